import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from acreline.sources.scratch import materialize
from tests.compare import to_multiset, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe, generate_text

PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 20)
CLEAN = [(100 + n, generate_text(100 + n, 40)) for n in range(60)]
# "blarg" is a placeholder for a toxic word.
TOXIC = [(200 + n, f"{generate_text(200 + n, 40)} blarg") for n in range(30)]


@pytest.fixture
def source(tmp_path) -> str:
    ids = [doc_id for doc_id, _ in CLEAN + TOXIC]
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": [int(i >= 200) for i in ids]}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, source):
    duplicate = (300, CLEAN[0][1].upper())
    contaminated = (301, f"{generate_text(301, 30)} {ITEM}")
    overlapping = [(n, f"{generate_text(n, 100)}\n{PASSAGE}") for n in (302, 303)]
    docs = make_dataframe(
        spark, [*EDGE_CASE_ROWS, *CLEAN, *TOXIC, duplicate, contaminated, *overlapping]
    ).withColumn("n_chars", F.length("text"))
    stage_diffs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, source))
        assert result_df.dtypes == docs.dtypes
        before, after = (
            to_multiset(df.select("doc_id", "text")) for df in (docs, result_df)
        )
        stage_diffs.append((set(before - after), set(after - before)))
        docs = result_df
    assert stage_diffs == [
        (set(TOXIC), set()),
        ({duplicate, EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[9]}, set()),
        (
            {*overlapping, EDGE_CASE_ROWS[-1]},
            {(n, text.removesuffix(PASSAGE)) for n, text in overlapping},
        ),
        ({contaminated}, set()),
    ]
    assert docs.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()
    tokenized = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert to_multiset(tokenized.select("doc_id", "text")) == to_multiset(
        docs.select("doc_id", F.nvl("text", F.lit("")))
    )


def test_pipeline_handles_empty_corpus(spark, source):
    make_dataframe(spark, []).write.parquet(f"{source}/documents.parquet")
    assert to_tuples(corpus_pipeline.run(spark, source)) == []
