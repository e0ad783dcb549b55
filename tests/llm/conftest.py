import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rotorlens.llm.queries import BYTE_BPE, SENTENCEPIECE
from rotorlens.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def piece_path() -> str:
    return resolve_tokenizer_path(SENTENCEPIECE)


@pytest.fixture(scope="session")
def plain_ids(bpe_path):
    """Return a reference encoder that converts a whole text to token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
