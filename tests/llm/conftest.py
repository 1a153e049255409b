import pytest
from tokenizers import Tokenizer

from panelrank.llm.tokenization import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    """Reference tokenizer for verifying the library's token ids."""
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"
