"""Default parameters of every job, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters of a rebuild and of the operators it runs.

    The defaults are the recommender's documented settings: ALS of rank 30 with
    20 iterations, 3 recommendations per user, 3 neighbours per product over a
    co-occurrence support of 0.07 of the distinct interactions, and pattern
    mining at support 0.4 and confidence 0.7.
    """

    # similar products
    n_max_sims: int = 3
    cooccurrence_support: float = 0.07
    # recommendations
    n_recommendations: int = 3
    history_rule: str = "skip_top"
    # implicit ALS (Hu, Koren, Volinsky 2008)
    als_rank: int = 30
    als_iterations: int = 20
    als_reg_param: float = 0.01
    als_alpha: float = 1.0
    als_seed: int = 42
    als_user_blocks: int | None = None      # None: by the number of ratings
    als_item_blocks: int | None = None
    # frequent patterns
    min_support: float = 0.4
    min_confidence: float = 0.7
    fp_partitions: int | None = None        # None: the session's shuffle partitions
    # event table analysed
    event_type: str = "view"
    # users with more distinct products than this are split over several
    # tasks when their product pairs are built
    pair_split_products: int = 2000


DEFAULTS = Settings()
