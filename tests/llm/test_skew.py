"""Test that Spark splits skewed partitions when a third of the rows share a key and broadcasting is disabled."""

import pytest

from reelmill.llm import components, jaccard, language_models, substrings, warc
from reelmill.workspace import materialize


@pytest.fixture(autouse=True)
def splitting(configure, as_if_large):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def written_by(monkeypatch):
    """Return a function that patches a module to record the first DataFrame it materializes under each label."""

    def capture_writes(module):
        dfs_by_label = {}

        def materialize_spy(df, label):
            dfs_by_label.setdefault(label, df)
            return materialize(df, label)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return dfs_by_label

    return capture_writes


def test_frequent_warc_payload_uses_skew_join(spark, tmp_path, written_by, final_plan):
    pages = spark.range(9000).selectExpr(
        "id AS page_id", "'' AS url", "string(if(id % 3 = 0, -1, id DIV 30)) AS html"
    )
    dfs_by_label = written_by(warc)
    warc.write_archives(pages, str(tmp_path / "archives"))
    assert "skew=true" in final_plan(dfs_by_label["revisits"])


def test_large_component_root_uses_skew_join(spark, monkeypatch, final_plan):
    materialized_dfs = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, label: materialized_dfs.append(df) or materialize(df, label),
    )
    edges = spark.range(1, 9000).selectExpr(
        "id AS node", "if(id % 3 = 0, 1, id - 1) AS root"
    )
    roots = components.find_connected_components(
        edges.filter("node = 1 OR node % 3 != 1")
    )
    assert roots.filter("root = 0").count() == 3001
    assert "skew=true" in final_plan(materialized_dfs[-1])


def test_large_near_duplicate_cluster_core_uses_skew_join(spark, final_plan):
    pool_expr = "if(id % 3 = 0, 0, id DIV 30) AS pool"
    members = spark.range(9000).selectExpr(
        pool_expr, "id AS doc_id", "1L AS copies", "true AS is_core"
    )
    assert "skew=true" in final_plan(jaccard._build_core_links(members))


def test_frequent_out_of_vocabulary_word_uses_skew_join(spark, documents, final_plan):
    model = language_models.UnigramModel.fit(documents([(1, "known")]))
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, -1, id DIV 30)) AS text"
    )
    plan_lines = final_plan(language_models.score(docs, {"words": model})).splitlines()
    assert any(
        "skew=true" in line and "[key#" in line and "Inner" in line
        for line in plan_lines
    )


def test_drop_repeats_shuffles_texts_once_and_null_ids_bypass_shuffle(
    spark, final_plan
):
    docs = spark.range(90).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "repeat('a b ', 20) || id AS text"
    )
    plan = final_plan(substrings.drop_repeats(materialize(docs, "documents")))
    assert "ReusedExchange" in plan and "IsNull(doc_id)" in plan
