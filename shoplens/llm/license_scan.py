"""Licence texts inside documents, by Dice coefficient over word bigrams.

Texts and templates are reduced to lower-case words.  A document is compared with a template
through windows as long as the template; the window with most of the template's bigrams gets
the coefficient 2 |W and T| / (|W| + |T|) of the two bigram sets.  A template is skipped when
the document's size, or the number of its bigrams that the template has, can't reach the
threshold.

One-line notices ("Licensed under the GNU General Public License, version 2") differ from each
other by a word or two, which a coefficient can't settle.  They are read as a phrase of lead,
licence name and version, and count as coefficient 1.  Of full texts in several versions that
match the same passage, the best one stays.

Defined results: null, empty and one-word texts have no licences.  A match inside a longer one
is listed after those that aren't, and equal coefficients are listed by name.  A notice without
a version gives the name alone (``GPL``).  Every row is scanned whole; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\W_]+")

# Short licence texts without names and years; the long ones are in ``license_texts``.
TEMPLATES = {
    "Apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

# What tells the variants of a text apart, in the order in which they are tried.
VARIANTS = {"BSD": {"BSD-4-Clause": r"all advertising materials", "BSD-3-Clause": r"names? of .{1,200}? endorse",
                    "BSD-2-Clause": r"this software is provided"}}

# Licence names in notices, as words; "license" also stands for "licence".
VERSIONED = {
    "LGPL": "gnu (?:lesser|library) (?:general )?public license|lesser general public license|(?:gnu )?lgpl",
    "AGPL": "(?:gnu )?affero (?:general )?public license|(?:gnu )?agpl",
    "GPL": "(?:gnu )?general public license|gnu public license|(?:gnu )?gpl",
    "GFDL": "(?:gnu )?free documentation license|(?:gnu )?g?fdl",
    "Apache": "apache(?: software)?(?: license)?",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    "EUPL": "european union public license|eupl",
    "CDDL": "common development and distribution license|cddl",
    "BSL": "boost software license|bsl",
    "OFL": "(?:sil )?open font license|ofl",
    "OSL": "open software license|osl",
    "AFL": "academic free license|afl",
    "Artistic": "artistic(?: license)?",
    "CC0": "(?:creative commons )?cc0|creative commons zero",
    "CC": "(?:cc|creative commons)(?: license)? (?:by|attribution)(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv(?:ative)?s?(?: works)?))*",
}
UNVERSIONED = {
    "MIT-notice": "mit|expat", "ISC": "isc", "Zlib": "zlib", "Unlicense": "unlicense", "WTFPL": "wtfpl", "MS-PL": "microsoft public license|ms pl",
    "BSD-2-Clause": "(?:bsd )?(?:2|two) clause(?: bsd)?|simplified bsd|freebsd", "BSD-3-Clause": "(?:bsd )?(?:3|three) clause(?: bsd)?|(?:new|modified|revised) bsd",
    "BSD-4-Clause": "(?:bsd )?(?:4|four) clause(?: bsd)?|original bsd", "BSD": "bsd",
}
ELEMENTS = {"NC": "n(?:c|on)", "SA": "s(?:a|hare)", "ND": "n(?:d|o ?deriv)"}


def _notice_pattern() -> re.Pattern:
    names = "|".join(f"(?P<{name.replace('-', '_')}>{words})" for name, words in (VERSIONED | UNVERSIONED).items())
    article = "(?: (?:the|an?))?"
    return re.compile(
        r"\b(?:(?:(?:licensed|released|distributed|published|available|provided) )?(?:under|subject to)"
        rf"{article}(?: terms(?: and conditions)? of{article})?(?: (?:version|v) ?(?P<before>\d(?: \d)?) of{article})?|spdx license identifier) "
        rf"(?:{names})(?: (?:[al]?gpl|mpl))?(?: as published by the free software foundation(?: either)?)?"
        r"(?: ?(?:version |v ?)?(?P<after>\d(?: \d)?))?(?: (?:international|unported|generic))?(?: license)?\b")


NOTICE = _notice_pattern()


def find_notices(words: list[str]) -> list[dict]:
    """The licences named in notices, each at its first place."""
    text, found = " ".join(words).replace("licence", "license").replace("licenced", "licensed"), {}
    for match in NOTICE.finditer(text):
        groups = {name: value for name, value in match.groupdict().items() if value}
        version = groups.pop("after", None) or groups.pop("before", None)
        groups.pop("before", None)
        (name, called), = groups.items()
        name = name.replace("_", "-")
        if "licen" not in match[0] and (name in UNVERSIONED or name in ("Apache", "Artistic")):
            continue                            # "under MIT supervision"
        if name == "CC":
            name = "-".join(["CC-BY", *(part for part, pattern in ELEMENTS.items() if re.search(rf" {pattern}", called))])
        if version and name not in UNVERSIONED:
            name += "-" + (version.replace(" ", ".") if " " in version else f"{version}.0")
        found.setdefault(name, {"license": name, "score": 1.0, "first_word": text.count(" ", 0, match.start()), "n_words": match[0].count(" ") + 1})
    return [*found.values()]


def _covers(one: dict, other: dict) -> bool:
    """Whether a match is longer than another and holds most of it."""
    middle = other["first_word"] + other["n_words"] // 2
    return one["n_words"] > other["n_words"] and one["first_word"] <= middle < one["first_word"] + one["n_words"]


def settle(found: list[dict]) -> list[dict]:
    """Keep one match per licence, and of a text's versions that match one passage the best; sort them."""
    family = lambda match: re.sub(r"-\d.*", "", match["license"])
    kept: dict[str, dict] = {}
    long = [m for m in found if m["n_words"] > LONG]
    for match in sorted(found, key=lambda m: (-m["n_words"], -m["score"])):
        rivals = [m for m in long if family(m) == family(match) and m["score"] > match["score"]
                  and m["first_word"] < match["first_word"] + match["n_words"] and match["first_word"] < m["first_word"] + m["n_words"]]
        if match["n_words"] <= LONG or not rivals:
            kept.setdefault(match["license"], match)
    return sorted(kept.values(), key=lambda m: (any(_covers(o, m) for o in kept.values()), -m["score"], m["license"]))


LONG = 800            # words from which a match is one of a full text


@cache
def full_texts() -> dict[str, str]:
    """The long licence texts by name."""
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files(__package__).joinpath("license_texts").iterdir()
            if file.name.endswith(".txt")}


class Scanner:
    """Compares texts with licence templates."""

    def __init__(self, templates: dict[str, str], threshold: float):
        self.threshold = threshold
        self.numbers: dict[str, int] = {}
        named = {name: np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.lower())], np.int64)
                 for name, text in sorted(templates.items())}
        self.base = len(self.numbers) + 1
        self.templates = {name: (max(1, len(words) - 1), np.unique(self._bigrams(words))) for name, words in named.items()}
        self.all = np.unique(np.concatenate([b for _, b in self.templates.values()]))
        self.held_by = np.stack([np.isin(self.all, b) for _, b in self.templates.values()], axis=1)

    def _bigrams(self, words: np.ndarray) -> np.ndarray:
        return np.where((words[:-1] > 0) & (words[1:] > 0), words[:-1] * self.base + words[1:], -np.arange(1, max(1, len(words))))

    def scan(self, text: str | None) -> list[dict]:
        """The licences of a text with coefficient and place, best first."""
        get = self.numbers.get
        named = WORD.findall((text or "").lower())
        words = np.array([get(w, 0) for w in named], np.int64)
        found = []
        if len(words) < 2:
            return found
        bigrams = self._bigrams(words)          # one with an unknown word has a number of its own
        place = np.minimum(np.searchsorted(self.all, bigrams), len(self.all) - 1)
        at = np.flatnonzero(self.all[place] == bigrams)
        place = place[at]
        present = self.held_by[np.flatnonzero(np.bincount(place))].sum(axis=0)
        for column, (name, (length, wanted)) in enumerate(self.templates.items()):
            width = min(length, len(bigrams))
            reachable = self.threshold * (width + len(wanted)) / 2
            # a window of few or repeated bigrams can be a smaller set, so only the hits bound it
            if min(present[column], width) < self.threshold * len(wanted) / (2 - self.threshold):
                continue
            hits = np.zeros(len(bigrams) + 1, np.int64)
            hits[at + 1] = self.held_by[place, column]
            hits = np.cumsum(hits)
            held = hits[width:] - hits[:-width]
            start = int(held.argmax())
            if held[start] < min(reachable, self.threshold * len(wanted) / (2 - self.threshold)):
                continue
            window = np.unique(bigrams[start:start + width])
            score = 2 * len(np.intersect1d(window, wanted, assume_unique=True)) / (len(window) + len(wanted))
            if score >= self.threshold:
                after = " ".join(named[start:start + width + 200]) if name in VARIANTS else ""
                name = next((variant for variant, pattern in VARIANTS.get(name, {}).items() if re.search(pattern, after)), name)
                found.append({"license": name, "score": score, "first_word": start, "n_words": width + 1})
        return settle(found + find_notices(named))


@cache
def _scanner(threshold: float) -> Scanner:
    return Scanner(TEMPLATES | full_texts(), threshold)


def scan_licenses(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``doc_id, n_licenses, license, score, licenses`` for every row.

    ``license`` and ``score`` are the best match, null if there is none; ``licenses`` lists
    all of them with the place of their window in the document's words.
    """
    one = "license string, score double, first_word int, n_words int"

    def scan(batches):
        kind = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        scanner = _scanner(threshold)
        for batch in batches:
            found = pa.array([scanner.scan(text.as_py()) for text in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "licenses"])

    return (documents.select("doc_id", "text")
            .mapInArrow(scan, f"doc_id long, licenses array<struct<{one.replace(' ', ':').replace(',:', ', ')}>>")
            .selectExpr("doc_id", "size(licenses) AS n_licenses", "try_element_at(licenses, 1).license AS license",
                        "try_element_at(licenses, 1).score AS score", "licenses"))
