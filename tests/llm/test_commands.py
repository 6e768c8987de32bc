"""End-to-end tests for the CLI commands. All input, including the credential, is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyfit.llm.bpe import tokenizer_file
from tallyfit.llm.commands import main
from tallyfit.llm.queries import RANK_FILE, TOKENIZER_FILE

TEXTS = ["kalo mi nuta", "kalo mi nuta", "verschung zu token=made-up-credential"]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        result_path = tmp_path_factory.mktemp("command") / "result"
        main([*map(str, args), "--result", str(result_path)])
        return result_path

    return run_command


@pytest.fixture
def docs(tmp_path):
    doc_columns = {
        "doc_id": [0, 1, 2],
        "text": TEXTS,
        "lang": ["aa", "aa", "bb"],
        "html": [f"<p>{text}" for text in TEXTS],
    }
    vector_columns = {
        "vec_id": [0, 1, 2],
        "embedding": [[1.0, 0.0], [2.0, 0.1], [0.0, 1.0]],
    }
    pq.write_table(pa.table(doc_columns | vector_columns), tmp_path / "docs.parquet")
    return tmp_path / "docs.parquet"


def column(path, name: str) -> list:
    table = pq.read_table(path)
    return table.sort_by(table.column_names[0])[name].to_pylist()


def test_cleaning_commands(run, docs):
    assert column(run("extract-pages", docs), "text") == TEXTS
    assert [
        detected["lang"]
        for detected in column(run("identify-languages", docs, docs), "language")
    ] == ["aa", "aa", "bb"]
    assert (
        column(run("scan-secrets", docs, "--redact"), "text")[2]
        == "verschung zu token=[SECRET]"
    )


def test_deduplication_commands(run, docs):
    assert column(run("dedup-lines", docs), "n_removed") == [0, 1, 0]
    assert column(run("dedup-documents", docs), "doc_id") == [0, 2]
    assert column(run("dedup-embeddings", docs), "kept") == [True, False, True]
    assert column(run("fingerprint-documents", docs), "n_near") == [1, 1, 0]


def test_encode_decode_and_pack_commands(run, docs):
    encoded_path = run("encode-documents", docs, tokenizer_file(RANK_FILE))
    assert (
        column(
            run("decode-documents", encoded_path, tokenizer_file(TOKENIZER_FILE)),
            "text",
        )
        == TEXTS
    )
    packed_path = run(
        "pack-documents", docs, tokenizer_file(TOKENIZER_FILE), "--length", 8
    )
    assert sum(column(packed_path, "n_tokens")) == sum(
        len(ids) + 1 for ids in column(encoded_path, "ids")
    )


def test_resharding_from_existing_layout(run, docs, tmp_path):
    two_shards = run("reshard-documents", docs, tmp_path / "two", 2)
    one_shard = run(
        "reshard-documents", tmp_path / "two", tmp_path / "one", 1, "--from-layout"
    )
    assert column(two_shards, "n_rows") == [2, 1] and sorted(
        column(one_shard, "uri")
    ) == sorted(column(two_shards, "uri"))
