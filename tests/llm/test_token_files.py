"""Round-trip tests for compressed token files, covering ordered reads and lookups by ID."""

from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    as_bytes,
    checksum,
    create_docs_df,
    generate_text,
    load_texts_by_id,
    reference_token_ids,
)
from yearahead.llm.jobs import store_token_ids
from yearahead.llm.token_files import read_document, read_token_files, write_token_files
from yearahead.session import small_table
from yearahead.sources import filesystem


def test_job_round_trips_all_documents_in_order(spark, small_dir):
    token_ids = {
        n: reference_token_ids(text, 2)
        for n, text in sorted(load_texts_by_id(spark, small_dir).items())
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (n, start, len(token_ids[n]), checksum(token_ids[n]))
        for n, start in zip(token_ids, offsets)
    ]
    assert sorted(store_token_ids(spark, small_dir).collect()) == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_through_many_small_files(spark, tmp_path, end_id):
    output_dir = str(tmp_path / "ids")
    rows = [
        (-(2**63), "first"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000)]),
        (40, "same"),
        (40, "same"),
    ]
    rows += [(2**63 - 1, "last"), (None, "no id")]
    docs = small_table(spark, rows[::-1], DOCS_SCHEMA).withColumns(
        {"start": lit(1), "ids": lit(2)}
    )
    write_token_files(docs, output_dir, end_id, file_bytes=60)

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(r.doc_id, r.ids) for r in actual] == [
        (doc_id, as_bytes(reference_token_ids(text, end_id))) for doc_id, text in rows
    ]
    assert [r.start for r in actual] == [
        0,
        *accumulate(r.n_tokens for r in actual[:-1]),
    ]
    for doc_id, text in (rows[0], rows[1], rows[6], rows[-2]):
        assert read_document(spark, output_dir, doc_id) == reference_token_ids(
            text, end_id
        )
    with pytest.raises(KeyError):
        read_document(spark, output_dir, 39)


def test_compression_dictionary_shrinks_short_documents_and_is_validated_on_read(
    spark, tmp_path
):
    docs = create_docs_df(
        spark,
        [
            f"{generate_text(20, n % 30)} {generate_text(20, n % 7)} {n}"
            for n in range(2000)
        ],
    )
    sizes = {}
    for name, n_samples in (("plain", 0), ("shared", 1000)):
        write_token_files(docs, str(tmp_path / name), 2, dictionary_docs=n_samples)
        sizes[name] = sum(
            file.stat().st_size for file in (tmp_path / name).rglob("part*.ids.zst")
        )
    assert sizes["shared"] < 0.5 * sizes["plain"]

    filesystem.write_bytes(spark, f"{tmp_path}/shared/dictionary", b"another")
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_files(spark, f"{tmp_path}/shared").collect()


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_token_files(create_docs_df(spark, []), f"{tmp_path}/ids", 2)
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 0
