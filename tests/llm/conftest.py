import shutil

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, samples_dir) -> str:
    """Return the path to a copy of the smallest sample corpus with edge-case documents added."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark", "pages"):
        shutil.copyfile(
            samples_dir / f"sf0.001/{table}.parquet", output_dir / f"{table}.parquet"
        )
    docs = parquet.read_table(samples_dir / "sf0.001/documents.parquet")
    edge_case_docs = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    all_docs = pa.concat_tables(
        [docs, pa.Table.from_pylist(edge_case_docs, docs.schema)]
    )
    parquet.write_table(all_docs, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Yield a DuckDB connection with the test corpus's tables registered as views."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        yield connection
