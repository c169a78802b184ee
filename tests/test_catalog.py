import pytest

from acreline.operators import catalog
from acreline.operators.organisations import build_package
from acreline.plans.catalog import dataset_visibility, group_collections, read_catalog
from acreline.plans.scheduling import collection_run_order
from tests.compare import assert_rows, to_tuples
from tests.tables import make_dataframe, write_files

COLLECTIONS_SCHEMA = "collection string, datasets array<string>, first_row bigint"


@pytest.mark.parametrize(
    ("environment", "visible"),
    [
        ("development", ["production", "staging", "development"]),
        ("staging", ["production", "staging"]),
        ("production", ["production"]),
        ("elsewhere", ["production"]),
    ],
)
def test_availability_follows_environment_hierarchy(spark, environment, visible):
    dataset_envs = [
        "production",
        "staging",
        "development",
        "Production",
        "staging ",
        "",
        None,
    ]
    datasets_df = make_dataframe(
        spark, "environment string", [(env,) for env in dataset_envs]
    )
    assert_rows(
        catalog.filter_available(datasets_df, environment), [(env,) for env in visible]
    )


def test_filter_catalog_combines_predicates(spark):
    rows = [
        ("dataset", "geography", "a"),
        ("dataset", "geography", ""),
        (None, "geography", "b"),
        ("dataset", None, "c"),
    ]
    datasets_df = make_dataframe(
        spark, "realm string, typology string, collection string", rows
    )
    assert_rows(
        catalog.filter_catalog(datasets_df, realm="dataset", typology="geography"),
        rows[:2],
    )
    assert_rows(
        catalog.filter_catalog(datasets_df, typology="geography", has_collection=True),
        [rows[0], rows[2]],
    )


@pytest.mark.parametrize(
    ("mode", "kept"), [("all", ["a", "c", None]), ("explicit", ["a"]), ("none", [])]
)
def test_selection_modes(spark, mode, kept):
    names_df = make_dataframe(spark, "name string", [("a",), ("b",), ("c",), (None,)])
    assert_rows(
        catalog.filter_selected(names_df, "name", mode, ["a", "b"], exclude=["b"]),
        [(name,) for name in kept],
    )


def test_selection_overrides_environment_default(spark, small_source):
    for mode, selected in [("all", True), ("none", False)]:
        assert_rows(
            collection_run_order(spark, small_source, selection=mode)
            .select("selected")
            .distinct(),
            [(selected,)],
        )
    with pytest.raises(ValueError, match="selection must be one of"):
        collection_run_order(spark, small_source, selection="some")


def test_grouping_preserves_order_and_duplicates_and_skips_blanks(spark):
    rows = [
        ("x", "b", 5),
        ("y", "c", 4),
        ("x", "z", 1),
        ("x", "b", 9),
        ("", "d", 2),
        ("y", None, 3),
    ]
    collections_df = catalog.group_collections(
        make_dataframe(
            spark, "collection string, dataset string, first_row bigint", rows
        )
    )
    assert sorted(to_tuples(collections_df)) == [
        ("x", ["z", "b", "b"], 1),
        ("y", ["c"], 4),
    ]
    members_df = catalog.flatten_collections(collections_df).select(
        "collection", "member_no", "dataset"
    )
    assert_rows(
        members_df, [("x", 1, "z"), ("x", 2, "b"), ("x", 3, "b"), ("y", 1, "c")]
    )


def test_pruning_drops_unavailable_datasets_and_empty_collections(spark):
    collections_df = make_dataframe(
        spark,
        COLLECTIONS_SCHEMA,
        [
            ("bodies", ["towns", "trial", "unlisted", "parks"], 1),
            ("future", ["draft"], 2),
        ],
    )
    dataset_envs = [
        ("towns", "production"),
        ("trial", "development"),
        ("parks", "staging"),
        ("draft", "development"),
    ]
    pruned_df = catalog.prune_collections(
        collections_df,
        make_dataframe(spark, "dataset string, environment string", dataset_envs),
        ["staging"],
    )
    assert to_tuples(pruned_df.select("collection", "datasets")) == [
        ("bodies", ["towns", "parks"])
    ]


def test_lookup_prefers_alias_and_falls_back_to_first_collection(spark):
    collections_df = make_dataframe(
        spark,
        COLLECTIONS_SCHEMA,
        [("a", ["shared", "special"], 2), ("b", ["shared"], 1)],
    )
    datasets_df = make_dataframe(
        spark, "dataset string", [("shared",), ("special",), ("stray",)]
    )
    result_df = catalog.lookup_collection(
        datasets_df, collections_df, {"special": "builder"}
    )
    assert_rows(
        catalog.with_artifact_paths(result_df, root="store/", extension="csv"),
        [
            (
                "shared",
                "b",
                "store/b-collection/dataset/shared.csv",
                "store/b-collection/state.json",
            ),
            (
                "special",
                "builder",
                "store/builder-collection/dataset/special.csv",
                "store/builder-collection/state.json",
            ),
            ("stray", None, None, None),
        ],
    )


def test_run_order_puts_priority_collections_first_then_sorts_by_datasets(spark):
    rows = [
        ("a", ["m", "n"], 1),
        ("b", ["m"], 3),
        ("floods", ["z"], 4),
        ("c", ["m"], 2),
        ("trees", ["y"], 5),
    ]
    ordered_df = catalog.with_run_order(
        make_dataframe(spark, COLLECTIONS_SCHEMA, rows),
        first=["absent", "floods", "trees"],
    )
    assert_rows(
        ordered_df.select("run_order", "collection"),
        list(enumerate(["floods", "trees", "c", "b", "a"], start=1)),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_catalog_deduplicates_keeping_last_row_and_first_position(
    spark, tmp_path, line_end
):
    lines = [
        "note,dataset",
        "old,b",
        '" é, ""q"" \\\r\nnext\nline ",a',
        "nameless,",
        ",b",
        "007, a",
    ]
    catalog_dir = write_files(tmp_path, {"catalog.csv": line_end.join(lines)})
    assert_rows(
        read_catalog(spark, f"{catalog_dir}/catalog.csv"),
        [
            ("b", 1, None, 2),
            ("a", 2, ' é, "q" \\\r\nnext\nline ', 1),
            (" a", 3, "007", 1),
        ],
    )


def test_jobs_accept_catalog_csv_with_missing_columns(spark, tmp_path):
    source = write_files(
        tmp_path,
        {
            "dataset_catalog.csv": "Collection,dataset,extra\nwater,ponds\nwater,lakes,x\n"
        },
    )
    assert_rows(group_collections(spark, source), [("water", "ponds,lakes", 2, 1)])
    assert dataset_visibility(spark, source).filter("available").isEmpty()


def test_rejects_catalog_without_dataset_column(spark, tmp_path):
    with pytest.raises(ValueError, match="no dataset column"):
        read_catalog(
            spark, write_files(tmp_path, {"catalog.csv": "name,collection\na,b\n"})
        )


def test_build_package_keeps_entire_row_from_last_member_per_key(spark):
    first_df = make_dataframe(
        spark,
        "row_no bigint, code string, seats string",
        [(7, "a", "3"), (8, "b", "4"), (9, "", "5")],
    )
    second_df = make_dataframe(
        spark,
        "row_no bigint, remit string, code string",
        [(2, "parks", "a"), (1, "roads", "a")],
    )
    package_df = build_package([first_df, second_df], "code").select(
        "code", "seats", "remit", "n_rows"
    )
    assert_rows(package_df, [("a", None, "parks", 3), ("b", "4", None, 1)])


def test_dataset_filter_handles_special_characters_and_is_pushed_down(spark, output):
    names = ["o'clock", "back\\slash", "${env:HOME}", "forêt", ""]
    make_dataframe(
        spark, "dataset string", [(name,) for name in (*names, "other", None)]
    ).write.parquet(output)
    datasets_df = spark.read.parquet(output)
    filtered_df = catalog.filter_by_datasets(datasets_df, names)
    assert sorted(name for (name,) in to_tuples(filtered_df)) == sorted(names)
    assert (
        "PushedFilters: [In(dataset"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert catalog.filter_by_datasets(datasets_df, []).isEmpty()
