"""A worker holds the large helper of one job at a time."""

from shoplens.llm import worker_cache


def test_one_helper_at_a_time():
    made = []

    def make(name):
        made.append(name)
        return [name]

    first = worker_cache.keep("a", lambda: make("a"))
    assert worker_cache.keep("a", lambda: make("a")) is first
    worker_cache.keep("b", lambda: make("b"))           # gives up the first one
    assert worker_cache.keep("a", lambda: make("a")) is not first
    worker_cache.release()
    worker_cache.keep("a", lambda: make("a"))
    assert made == ["a", "b", "a", "a"]
