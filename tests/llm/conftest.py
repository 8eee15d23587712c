"""Fixtures for the smallest sample corpus, used to check queries end to end against pure-Python references."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import Document


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
