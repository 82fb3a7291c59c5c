"""Example-based and property-based tests for the operators, using inline test data."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from rxassay.functions.dates import normalize_date
from rxassay.functions.names import (
    char_bitmask,
    name_similarity,
    bigram_bitmask,
    similarity_upper_bound,
)
from rxassay.functions.numbers import differ_by_one, round_half_even
from rxassay.functions.sql import with_columns, literal
from rxassay.operators import (
    categories,
    checks,
    claims,
    clipping,
    counters,
    dependencies,
    entities,
    flag_model,
    graphs,
    repair,
    table_catalog,
)
from rxassay.operators.matching import NameMatcher, likely_matches
from rxassay.operators.quantiles import count_distinct_numbers, compute_fences
from rxassay.operators.skew import Lookup, salted_join
from rxassay.operators.table_profile import count_measure_values, profile_tables
from rxassay.sources.csv_files import format_csv_line
from rxassay.sources.sheets import Sheets, decode_files
from rxassay.sources.tables import load, create_local_df
from tests.brute_force import values as v
from tests.brute_force.sheets import read_csv
from tests.odd_tables import TEXTS
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    settings,
)

fast_settings = search(max_examples=8, deadline=None, database=None, derandomize=True)


def make_column_df(spark, values, data_type="string", name="value"):
    return create_local_df(
        spark, list(enumerate(values)), f"row_no bigint, `{name}` {data_type}"
    )


def make_files_df(spark, contents):
    rows = [(f"{i}.csv", None, content) for i, content in enumerate(contents)]
    return create_local_df(
        spark, rows, "file_path string, modified_at timestamp_ntz, file_bytes binary"
    )


def test_capping_outliers_improves_quality_score(spark):
    quantities = [
        50,
        30,
        100,
        200,
        70,
        30,
        100,
        100,
        200,
        70,
        30,
        1000,
        20000000,
        79999999,
        88888888888,
    ]
    prices = [2.5, 5, 1.8, 3.2, 4.5, 5, 1.8, 1.8, 3.2, 4.5, 5, 320000, 6, 999999999, 8]
    raw_df = create_local_df(
        spark, list(zip(quantities, prices)), "Quantity bigint, `Price ($)` double"
    )
    bounds = repair.compute_table_fences({"stock": raw_df})["stock"]
    assert bounds == {"Quantity": (-750, 1410), "Price ($)": (-1.125, 9.475)}
    profiles_df = profile_tables(
        {"raw": raw_df, "curated": repair.cap_outliers(raw_df, bounds)}
    )
    metrics_df = profiles_df.selectExpr(
        "dataset",
        "size(findings)",
        "correlations.correlation",
        "validity",
        "consistency",
        "overall",
    )
    assert_same_rows(
        collect_rows(metrics_df),
        [("raw", 8, [], 8.3, 8.4, 9.1), ("curated", 2, [0.79], 10.0, 9.1, 9.8)],
    )


# The contact details and hash digest below are synthetic test data.
@pytest.mark.parametrize(
    "check, values, expected",
    [
        (checks.null_check, [None, "", "  ", "NA", "x"], (4, 5, 80.0)),
        (checks.duplicate_check, ["a", "a", "b", None, None], (4, 1, 5, 80.0)),
        (checks.sensitive_check, ["a@b.example 555-010-4567"], (1, 0, 1, 2, 1, 200.0)),
        (checks.encrypted_check, ["0f" * 16], (1, 1, 2, 1, 200.0)),
    ],
)
def test_checks_return_documented_counts(spark, check, values, expected):
    name = "it's a.b"
    assert collect_rows(
        check({"table": make_column_df(spark, values, name=name).drop("row_no")})
    ) == [("table", name, *expected)]


def test_round_half_even_uses_decimal_value(spark):
    df = make_column_df(spark, [0.125, 1.015, 0.1 + 0.035, -2.675, 1e300], "double")
    assert collect_rows(df.selectExpr(round_half_even("value"))) == [
        (0.12,),
        (1.02,),
        (0.14,),
        (-2.68,),
        (1e300,),
    ]


def test_sql_literal_round_trips_arbitrary_strings(spark):
    assert spark.range(1).selectExpr(literal(TEXTS)).first()[0] == TEXTS


def test_deduplication_depends_on_unique_column_order(spark):
    df = create_local_df(
        spark, [(0, 1, "x"), (1, 1, "y"), (2, 2, "y")], "row_no int, a int, b string"
    )
    assert_same_rows(
        collect_rows(repair.drop_duplicates(df, ["a", "b"], "row_no")),
        [(0, 1, "x"), (2, 2, "y")],
    )
    assert_same_rows(
        collect_rows(repair.drop_duplicates(df, ["b", "a"], "row_no")), [(0, 1, "x")]
    )


def test_normalize_headers_keeps_first_column_on_name_collision(spark):
    df = repair.normalize_headers(
        spark.sql("SELECT 1 AS ` a b`, 2 AS `a  b`, 3 AS `A b`")
    )
    assert (df.columns, tuple(df.first())) == (["a b", "A b"], (1, 3))


def test_spark_types_map_to_catalog_types(spark):
    row = (1, Decimal("1.50"), True, date(2024, 1, 1), timedelta(1), [1.0], b"\x00")
    df = spark.createDataFrame(
        [row],
        "row_no int, a decimal(5, 2), b boolean, c date, d interval day to second, e array<float>, f binary",
    )
    catalog_df = table_catalog.catalog_tables({"table": df}, "row_no").orderBy(
        "column_sequence"
    )
    assert [row.data_type for row in catalog_df.collect()] == [
        "float",
        "boolean",
        "date",
        "timedelta",
        "unknown",
        "unknown",
    ]


@pytest.mark.parametrize("broken_at", [None, 1, 120, 125, 150, 299])
def test_auto_increment_detection_rejects_gap_at_any_position(spark, broken_at):
    values = [
        (
            None
            if i == 7
            else round(i + 0.1 + (broken_at is not None and i >= broken_at), 1)
        )
        for i in range(300)
    ]
    with settings(spark, TINY_LIMITS):
        assert counters.auto_increment_columns(
            make_column_df(spark, values, "double"), "row_no"
        ) == ["value"] * (broken_at is None)


def test_sigma_clip_iterates_until_convergence(spark):
    df = make_column_df(
        spark,
        [1e9 + i % 3 for i in range(90)] + [10.0 ** (12 + 3 * i) for i in range(12)],
        "double",
    )
    (row,) = clipping.sigma_clip(
        count_measure_values({"table": df.drop("row_no")})
    ).collect()
    assert (row.rounds, row.removed_count, row.kept_max, row.kept_std) == (
        12,
        12,
        1e9 + 2,
        pytest.approx(0.8210708),
    )


def test_filled_dates_depend_only_on_key_and_seed(spark):
    def fill_dates(input_df, seed):
        return dict(
            collect_rows(
                repair.fill_missing_dates(
                    input_df,
                    "value",
                    "row_no",
                    seed,
                    (date(2020, 1, 1), date(2020, 1, 3)),
                )
            )
        )

    df = make_column_df(spark, [None] * 60)
    assert fill_dates(df, 1) == fill_dates(df.repartition(5), 1) != fill_dates(df, 2)
    assert set(fill_dates(df, 1).values()) == {"01/01/2020", "01/02/2020", "01/03/2020"}


@fast_settings
@given(
    st.lists(
        st.from_regex(
            r" ?([0-3]?[0-9]|[12][09]0[04]|(?i:feb))[-/ ]([0-3]?[0-9],?|Feb)[-/ ]([0-3][0-9]|[12][09]0[04])",
            fullmatch=True,
        ),
        min_size=40,
    )
)
def test_normalize_date_is_idempotent(spark, texts):
    normalized_df = make_column_df(spark, texts).selectExpr(
        f"{normalize_date('value')} AS once"
    )
    assert collect_rows(with_columns(normalized_df, twice=normalize_date("once"))) == [
        (v.us_date(text),) * 2 for text in texts
    ]


def test_decoding_arbitrary_bytes_matches_reference_reader(spark):
    rng = random.Random(0)
    tokens = [
        b"a",
        b"NA",
        b",",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"\xc3\xa9",
        b"\xe9",
        b"\xef\xbb\xbf",
        b"\x00",
    ]
    contents = [
        b"".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(3_000)
    ]
    sheets = map(read_csv, contents)
    expected = {
        f"{i}.csv": [sheet.header, sheet.records] if sheet else [None, None]
        for i, sheet in enumerate(sheets)
    }
    decoded_df = decode_files(make_files_df(spark, contents)).select(
        "file_path", "header", "records"
    )
    assert {path: sheet for path, *sheet in collect_rows(decoded_df)} == expected


def test_large_quoted_field_is_not_truncated(spark):
    decoded_df = decode_files(
        make_files_df(spark, [b'Note\n"' + b'a""\n,' * 200_000 + b'"'])
    )
    assert decoded_df.selectExpr("length(records[0][0])").first()[0] == 800_000


@fast_settings
@given(
    st.lists(st.lists(st.text('a ,"\r\n\ufeff'), min_size=1, max_size=3), min_size=20)
)
def test_csv_line_round_trips(spark, headers):
    lines_df = make_column_df(spark, headers, "array<string>").selectExpr(
        format_csv_line("value")
    )
    assert [
        read_csv(f"{line}\n".encode()).header for (line,) in collect_rows(lines_df)
    ] == headers


@pytest.mark.parametrize(
    "letters", ["ab ", "abcdefgé  ", "abcdefghijklmnopqrstuvwxyz019 "]
)
def test_similarity_join_finds_every_best_match(spark, letters):
    rng = random.Random(0)

    def random_string(max_length):
        return "".join(rng.choices(letters, k=rng.randint(0, max_length)))

    def apply_random_edits(name):
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + random_string(rng.choice([1, 1, 9]))
                + name[pos + rng.choice([0, 1, 1, 9]) :]
            )
        return (
            " ".join(rng.sample(name.split(), len(name.split())))
            if rng.random() < 0.3
            else name
        )

    entries = [random_string(24) for _ in range(120)]
    names = {
        name
        for _ in range(1_200)
        if v.is_valid_name(name := apply_random_edits(rng.choice(entries)))
    }
    reference_matcher = v.FuzzyMatcher(
        (i, entry) for i, entry in enumerate(entries) if v.is_valid_name(entry)
    )
    expected = [(name, *reference_matcher.best(name)) for name in names]
    matcher = NameMatcher(make_column_df(spark, entries).toDF("entry_no", "drug_name"))
    names_df = make_column_df(spark, names, name="name")
    assert_same_rows(collect_rows(matcher.best_matches(names_df)), expected)
    for threshold in (65, 80, 90):
        assert_same_rows(
            collect_rows(matcher.close_matches(names_df, threshold)),
            [match for match in expected if match[3] > threshold],
        )


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS])
def test_iqr_fences_are_exact_for_any_group_size(spark, limits):
    rng = random.Random(0)
    groups = {
        size: [
            rng.choice([None, 7.0, 7.0, rng.gauss(0, 9), rng.gauss(9, 9), rng.random()])
            for _ in range(size)
        ]
        for size in (*range(1, 40), 900)
    }
    numbers_df = create_local_df(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "size int, number double",
    )
    with settings(spark, limits):
        actual = collect_rows(
            compute_fences(count_distinct_numbers(numbers_df, ["size"]), ["size"])
        )
    assert_same_rows(
        actual, [(size, *v.iqr_fences(values)) for size, values in groups.items()]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id % 30 AS key", "id AS entry")
    with settings(spark, TINY_LIMITS):
        salted_df = Lookup(lookup_df, "key").join(skewed_df, how)
        assert "_salt" in get_query_plan(salted_df)
        assert_same_rows(
            collect_rows(salted_df), collect_rows(skewed_df.join(lookup_df, "key", how))
        )


@pytest.mark.parametrize("row_bytes", [None, "10000L"])
def test_join_key_with_few_large_rows_is_salted_across_tasks(spark, row_bytes):
    blocks_df = spark.range(120).selectExpr(
        "if(id < 100, 0, id) AS file", "id", "array(repeat('x', 10000)) AS cells"
    )
    rules_df = spark.range(120).selectExpr("id AS file", "-id AS rule")
    assert "_salt" not in get_query_plan(
        salted_join(blocks_df, rules_df, ["file"], row_bytes=row_bytes)
    )
    with settings(
        spark,
        {"spark.rxassay.taskBytes": "50000", "spark.sql.adaptive.enabled": "false"},
    ):
        salted_df = salted_join(blocks_df, rules_df, ["file"], row_bytes=row_bytes)
        joined_rows = with_columns(salted_df, task="spark_partition_id()").collect()
    assert sorted((row.id, row.rule) for row in joined_rows) == [
        (i, -i * (i >= 100)) for i in range(120)
    ]
    partition_ids = [row.task for row in joined_rows if row.file == 0]
    assert max(map(partition_ids.count, partition_ids)) < 50


def test_connected_components_handle_long_chains_and_hub_across_tasks(spark):
    nodes = random.Random(0).sample(range(600), 600)
    node_groups = [nodes[i : i + 2] for i in range(399) if i != 250] + [nodes[400:590]]
    keys_df = create_local_df(
        spark,
        [(node, key) for key, group in enumerate(node_groups) for node in group],
        "node bigint, key bigint",
    )
    with settings(spark, {"spark.rxassay.taskRows": "100"}):
        actual = collect_rows(
            graphs.cluster_by_shared_keys(spark.range(600), "id", keys_df).frame
        )
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for node, component in v.components(nodes, node_groups).items()
        ],
    )


def test_word_lists_tag_amounts_and_quantities(spark):
    sheets = Sheets.read(
        make_files_df(
            spark, [b"a,b,c\nForty-two dollars,half a mile,1\nsand dollars,500mg,2\n"]
        )
    )
    counts_df = entities.count_money_and_quantity_cells(sheets).orderBy("column_name")
    assert collect_rows(counts_df.select("money_cells", "unit_cells")) == [
        (1, 0),
        (0, 2),
        (0, 0),
    ]


def test_differ_by_one_is_exact_at_arbitrary_precision(spark):
    numbers = [
        "1.0000000000000000001",
        "2",
        "2.0000000000000000001",
        "1e34",
        str(10**34 + 1),
        "9" * 34,
        "-1e34",
    ]
    numbers += [
        "-" + "9" * 34,
        "-1e-30",
        "0." + "9" * 30,
        "-.25e0",
        " +0.750",
        "-0e99999999999",
        "1E0",
        "-10e-1",
    ]
    numbers += [
        "-0." + "9" * 30,
        "1e-30",
        "-1.25",
        "0.25e0",
        "1e400",
        "00012e-1",
        "2.2",
    ]
    pairs = [(earlier, later) for earlier in numbers for later in numbers]
    pairs_df = create_local_df(
        spark, [*pairs, ("1", None)], "earlier string, later string"
    )
    consecutive_df = pairs_df.where(differ_by_one("earlier", "later"))
    assert_same_rows(
        collect_rows(consecutive_df),
        [pair for pair in pairs if v.steps(list(map(Decimal, pair)))[1]],
    )


def random_words(seed, count, length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for _ in range(count)
    ]


def misspell(word, *positions):
    return "".join("0" if i in positions else letter for i, letter in enumerate(word))


def test_long_names_with_typos_at_both_ends_are_matched(spark):
    entries = random_words(0, 200, 30)
    names = [misspell(entry, 1, 4, 7, 26) for entry in entries]
    matches_df = likely_matches(
        make_column_df(spark, names, name="name"),
        make_column_df(spark, entries).toDF("entry_no", "drug_name"),
    )
    assert_same_rows(
        collect_rows(matches_df.select("name", "matched_name")), zip(names, entries)
    )


@pytest.mark.parametrize(
    "match",
    [
        likely_matches,
        lambda names_df, entries_df: NameMatcher(entries_df).best_matches(names_df),
    ],
)
def test_token_shared_by_all_names_does_not_cause_join_explosion(
    spark, monkeypatch, match
):
    join_row_counts = []

    def join_spy(lookup, df, how="inner", original_join=Lookup.join):
        if "entry_letters" in lookup.table.columns:
            join_row_counts.append(original_join(lookup, df).count())
        return original_join(lookup, df, how)

    monkeypatch.setattr(Lookup, "join", join_spy)
    for count in (1_000, 4_000):
        entries = [f"{word} hydrochloride" for word in random_words(count, count, 10)]
        names = [misspell(entry, 0) for entry in entries]
        matches_df = match(
            make_column_df(spark, names, name="name"),
            make_column_df(spark, entries).toDF("entry_no", "drug_name"),
        )
        assert_same_rows(
            collect_rows(matches_df.select("name", "matched_name")), zip(names, entries)
        )
        assert sum(join_row_counts) < 150 * count
        join_row_counts.clear()


def test_upper_bound_prunes_most_candidates_for_names_without_close_match(spark):
    entries = [f"{word[:5]} {word[5:]}" for word in random_words(0, 400, 11)]
    names = [misspell(entry, 0, 3, 7, 10) for entry in entries[:50]]
    candidates_df = create_local_df(
        spark,
        [(name, entry) for name in names for entry in entries],
        "name string, entry string",
    )
    signatures = {
        side: (f"length({side})", char_bitmask(side), bigram_bitmask(side))
        for side in ("name", "entry")
    }
    signatures_df = with_columns(
        candidates_df,
        **{
            f"{side}{i}": sql
            for side, signature in signatures.items()
            for i, sql in enumerate(signature)
        },
    )
    upper_bound_expr = similarity_upper_bound(
        *([f"{side}{i}" for i in range(3)] for side in signatures)
    )
    rows = collect_rows(
        signatures_df.selectExpr(
            "name", upper_bound_expr, name_similarity("name", "entry")
        )
    )
    best_scores = {
        name: max(row[2] for row in group)
        for name, group in v.group_by(rows, lambda row: row[0]).items()
    }
    assert max(best_scores.values()) < 80 and all(
        bound >= score for _, bound, score in rows
    )
    assert sum(bound >= best_scores[name] for name, bound, _ in rows) < 0.02 * len(rows)


def test_independent_identifiers_are_pruned_from_dependency_candidates(spark):
    df = spark.range(200_000).selectExpr(
        *(f"pmod(xxhash64(id, {i}), 60000) AS code{i}" for i in range(4))
    )
    values_df = dependencies._to_comparable_strings(
        with_columns(df, implied="code0 % 1000")
    )
    assert dependencies._find_candidate_pairs(
        values_df, dependencies.MAX_VIOLATION_PCT
    ) == [(0, 4)]


def test_long_misspelled_word_is_classified(spark):
    word = random_words(0, 1, 150)[0]
    rows = [
        (1, word, "rare"),
        (2, "one", "common"),
        (3, "two", "common"),
        (4, misspell(word, 75), None),
    ]
    filled_df = categories.fill_categories(
        create_local_df(
            spark, rows, "row_no bigint, product_name string, category string"
        )
    )
    assert filled_df.where("row_no = 4").first().filled_category == "rare"


def test_pages_with_many_links_stay_within_task_row_limit(spark):
    leaves = [f"leaf {i:03d}" for i in range(120)]
    rows = [("start", ["hub"]), ("hub", leaves), ("end", []), ("lost", [])]
    rows += [(leaf, ["hub", "end"]) for leaf in leaves]
    pages_df = create_local_df(spark, rows, "node string, targets array<string>")
    with settings(spark, {"spark.rxassay.taskRows": "25"}):
        assert (
            graphs.range_partition_links(pages_df)
            .groupBy("slice")
            .count()
            .where("count > 25")
            .isEmpty()
        )
        depths = dict(
            collect_rows(graphs.compute_link_depths(pages_df, "node = 'start'"))
        )
    assert depths == {
        "start": 0,
        "hub": 1,
        **dict.fromkeys(leaves, 2),
        "end": 3,
        "lost": None,
    }


def test_holdout_labels_do_not_leak_into_predictions(spark, cases):
    stock_df, encounters_df = (
        load(spark, cases["small"].folder, name)
        for name in ("stock_lots", "encounters")
    )
    relabeled_df = with_columns(
        stock_df, category="if(row_no % 5 = 0, 'other', category)"
    )
    assert_same_rows(
        *(
            collect_rows(
                categories.fill_categories(df).select("row_no", "predicted_category")
            )
            for df in (stock_df, relabeled_df)
        )
    )
    inflated_df = with_columns(
        encounters_df, claim_amount="claim_amount * if(row_no % 2 = 0, 9, 1)"
    )
    assert_same_rows(
        *(
            collect_rows(
                claims.score_claim_outliers(df, "row_no % 2 = 0").select(
                    "row_no", "expected_amount"
                )
            )
            for df in (encounters_df, inflated_df)
        )
    )

    def predict_flags(holdout_label):
        labels = [("0", "a", "Yes"), ("0", "b", "No"), ("1", "a", holdout_label)]
        rules_df = with_columns(
            create_local_df(
                spark, labels, "file_name string, column_name string, flag string"
            ),
            **dict.fromkeys(flag_model.LEARNED_FLAGS, "flag"),
        )
        sheets = Sheets.read(make_files_df(spark, [b"a,b\n$5,x\n", b"a\n$7\n"]))
        return collect_rows(
            flag_model.predict_column_flags(
                sheets, rules_df, "file_path = '1.csv'"
            ).drop("label")
        )

    assert_same_rows(predict_flags("Yes"), predict_flags("No"))
