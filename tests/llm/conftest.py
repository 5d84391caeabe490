import random

import pytest

from tillflow.llm.queries import default_tokenizer


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()
