import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, set_limits):
    """Run a test with broadcast joins, and again with salted joins and small tiles."""
    if request.param == "shuffled":
        set_limits(broadcast_values=2, task_values=2000, tile_rows=16)
