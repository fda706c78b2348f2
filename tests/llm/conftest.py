import os

import pytest

from marginmill.llm.packing import default_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return default_tokenizer_path()
