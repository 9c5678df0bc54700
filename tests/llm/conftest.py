import os
from pathlib import Path

import pytest

from gamelake.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
