import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import tally
from tallyhouse.llm.queries import read_table, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    return dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture
def small_blocks(monkeypatch):
    """Make a small corpus span many blocks and buckets."""
    monkeypatch.setattr(tally, "BATCH_BYTES", 20_000)
    monkeypatch.setattr(tally, "_BUCKET_KEYS", 5_000)
