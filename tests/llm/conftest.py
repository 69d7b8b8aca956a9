import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from groundswell.llm.queries import TOKENIZER_FILE
from groundswell.llm.vocabulary import Vocabulary
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return corpora.generate_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpora.table(spark, "documents", odd_rows)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
