import corpus_pipeline
from forecourt.session import materialize, create_small_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    result_multiset,
    split_words,
)

SCHEMA = "doc_id long, text string, source string, n_chars long"


def run_stages(spark, data_dir, rows):
    benchmark = create_small_df(
        spark, [(1, generate_text("exam", 30))], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    docs = documents(spark, rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, str(data_dir)), name)
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        yield docs


def test_each_stage_produces_expected_documents(spark, tmp_path):
    texts = {number: generate_text(number, 200) for number in range(40)}
    texts[0] += "\nHome | News | Contact"
    texts[50] = " | ".join(split_words(generate_text("menu", 80)))
    texts[51] = f"{texts[1]} One more sentence."
    texts[52] = f"{generate_text('before', 60)} {generate_text('exam', 30)}"
    rows = [
        (n, text, "big" if n % 4 else "small", len(text)) for n, text in texts.items()
    ]
    rows += [
        (*row, None, None) for row in edge_case_rows() if len(row[1] or "") < 10_000
    ]
    cleaned_df, deduped_df, decontaminated_df, mixed_df, sharded_df = run_stages(
        spark, tmp_path, rows
    )

    def collect_ids(docs):
        return [doc_id for (doc_id,) in result_multiset(docs, "doc_id").elements()]

    assert set(collect_ids(cleaned_df)) == {*range(40), 51, 52, 9010, 9050, None}
    assert (generate_text(0, 200), len(generate_text(0, 200))) in result_multiset(
        cleaned_df, "text", "n_chars"
    )
    assert sorted(collect_ids(deduped_df)) == [*range(40), 52, 9010, 9050]
    assert sorted(collect_ids(decontaminated_df)) == [*range(40), 9010, 9050]
    assert (
        collect_ids(mixed_df).count(9010) == 3
        and collect_ids(mixed_df).count(4) >= 2
        and len(set(collect_ids(mixed_df))) < 30
    )
    assert result_multiset(sharded_df, "doc_id", "text") == result_multiset(
        mixed_df, "doc_id", "text"
    )
    assert set(result_multiset(sharded_df, "shard", "slot").values()) == {1}


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert all(docs.isEmpty() for docs in run_stages(spark, tmp_path, []))
