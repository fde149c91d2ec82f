from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir(sample_dir):
    """Path to sf0.1, the only sample dataset with enough labels for training."""
    return str(Path(sample_dir).with_name("sf0.1"))
