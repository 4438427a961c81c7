import pytest

from starweave.llm import components, linking


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of candidate pairs that each bucket join step submits for verification."""
    counts = []
    original_merged = linking.BucketJoin._merged

    def merged_spy(self, members, pairs):
        counts.append(pairs.count())
        return original_merged(self, members, pairs)

    monkeypatch.setattr(linking.BucketJoin, "_merged", merged_spy)
    return counts
