"""Helpers for exercising large-table and job-failure code paths with small tables."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from rowmend.operators import knn
from rowmend.scaling import blocks, components, copies, lookup, nearest, quantiles
from rowmend.sources import bundle, workbooks
from rowmend.sources.files import Folder

_TINY_LIMITS = {
    lookup: {"BROADCAST_BYTES": 2_000, "ROWS_PER_SALT": 20},
    quantiles: {"SMALL_SPAN": 60, "BUCKETS": 16},
    nearest: {
        "MIN_BLOCK": 16,
        "MAX_BLOCK": 64,
        "MAX_SAMPLE": 400,
        "SAMPLE_PER_NEIGHBOUR": 4,
    },
    blocks: {"QUERIES_AT_ONCE": 16},
    components: {"EDGES_PER_TASK": 150},
    copies: {"COPIES_PER_RUN": 3},
    bundle: {"MAX_UPSERT_PARTS": 2, "HEAVY_KEY_ROWS": 20},
    knn: {"RARE_PATTERN_ROWS": 8},
    workbooks: {"ROWS_PER_PAGE": 4, "ROWS_PER_BATCH": 10},
}


@contextmanager
def tiny_limits() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        for module, limits in _TINY_LIMITS.items():
            for name, value in limits.items():
                patch.setattr(module, name, value)
        yield


@contextmanager
def failing_to_publish() -> Iterator[None]:
    """Make the job inside the block fail after writing its tables but before publishing them."""

    def raise_interrupted(*_) -> None:
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        yield
