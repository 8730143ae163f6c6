"""Compare the skew-handling operators with plain Python references, on inputs that force them to split their work."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support.results import assert_rows_equal, create_df, collect_rows
from wardgate.model import Field, Table
from wardgate.operators import ids, pairs, sequential
from wardgate.operators.graph import connected_components
from wardgate.operators.relations import nest_in_parts
from wardgate.operators.running import exact_quantiles, with_running_values

ID_LISTS = st.lists(
    st.none() | st.integers(-70, 130) | st.sampled_from([-(2**63), 2**63 - 1, 63, 64]),
    min_size=40,
)


@pytest.fixture
def dice():
    return Random(7)


@pytest.fixture
def packed(monkeypatch):
    """Treat every input as large, so that ids are packed into bitmap words."""
    monkeypatch.setattr(ids, "reads_much", lambda df: True)


@settings(max_examples=4)
@given(values=ID_LISTS)
def test_packed_ids_detect_all_duplicates(spark, packed, values):
    values = [*values, 1000, 1000, 1000, 1001, 2000, 2000, 2000, 2000, 3000, 3000]
    expected = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    assert_rows_equal(
        ids.repeated(create_df(spark, "id bigint", zip(values))), zip(expected)
    )


@settings(max_examples=4)
@given(lookup_ids=ID_LISTS, known_ids=ID_LISTS)
def test_packed_ids_flag_all_unknown_ids(spark, packed, lookup_ids, known_ids):
    df = create_df(spark, "id bigint", zip(lookup_ids))
    flagged_df = ids.flag_unknown_ids(
        df, df, create_df(spark, "id bigint", zip(set(known_ids))), "unknown"
    )
    assert_rows_equal(
        flagged_df,
        [
            (id_, None if id_ is None or id_ in known_ids else True)
            for id_ in lookup_ids
        ],
    )


@pytest.mark.parametrize("largest_plain_group", [0, 10, 1000])
def test_running_values_carry_across_slices(
    cluster, dice, monkeypatch, largest_plain_group
):
    monkeypatch.setattr(
        "wardgate.operators.running.LARGEST_PLAIN_GROUP", largest_plain_group
    )
    rows = [
        (dice.choice([5, 5, dice.randint(0, 12)]), pos, dice.choice([None, pos]))
        for pos in range(400)
    ]
    expected, totals, last_values = [], Counter(), {}
    for group, pos, value in rows:
        totals[group] += pos
        expected.append((group, pos, value, totals[group], last_values.get(group)))
        last_values[group] = value
    df = create_df(
        cluster, "grp int, place int, value int", dice.sample(rows, len(rows))
    )
    assert_rows_equal(
        with_running_values(
            df, "grp", ["place"], {"total": col("place")}, {"last": col("value")}
        ),
        expected,
    )


def test_exact_quantiles(cluster, dice):
    groups = {
        size: sorted(dice.randint(0, 60) for _ in range(size))
        for size in (1, 2, 4, 5, 200)
    }
    quantiles = {"low": Fraction(1, 4), "high": Fraction(3, 4)}
    df = create_df(
        cluster,
        "size int, value int",
        [(size, value) for size in groups for value in groups[size]],
    )
    expected = [
        (size, *(values[ceil(p * size) - 1] for p in quantiles.values()))
        for size, values in groups.items()
    ]
    assert_rows_equal(exact_quantiles(df, "size", "value", quantiles), expected)


def test_connected_components_on_path_and_star_graphs(spark, dice):
    path = dice.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(150, 250)),
        (300, 300),
    ]
    nodes_df = create_df(spark, "id bigint", zip([*path, *range(150, 250), 300, 301]))
    assert_rows_equal(
        connected_components(
            nodes_df,
            create_df(spark, "a bigint, b bigint", edges * 2),
            "id",
            "component",
        ),
        [
            *((n, 0, 100) for n in path),
            *((n, 150, 100) for n in range(150, 250)),
            (300, 300, 1),
            (301, 301, 1),
        ],
    )


def test_prior_states_propagate_across_multiple_block_levels(spark, dice, monkeypatch):
    monkeypatch.setattr(sequential, "BLOCK_SIZE", 4)
    keys = [
        key
        for key, num_events in enumerate([1, 4, 5, 16, 17, 90])
        for _ in range(num_events)
    ]
    dice.shuffle(keys)
    expected, states = [], {}
    for seq, key in enumerate(keys):
        expected.append((key, seq, states.setdefault(key, key % 5)))
        states[key] = (states[key] * 2 + seq) % 5
    df = create_df(
        spark,
        "key int, turn int, event int, start int",
        [(k, n, n, k % 5) for n, k in enumerate(keys)],
    )
    actual = sequential.compute_prior_states(
        df, "key", "turn", lambda s, event: (s * 2 + event) % 5, lit(list(range(5)))
    )
    assert_rows_equal(actual, expected)


def test_sequential_insert_conflicts_on_long_chain_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sequential, "CHAIN_STRETCH", 15)
    chain_rows = [(seq, seq // 2, f"M{(seq + 1) // 2}") for seq in range(30)]
    hot_key_rows = [(seq, 99, f"m{seq - 30} ") for seq in range(30, 80)]
    expected, inserted_by = [], {}
    for seq, phone, email in chain_rows + hot_key_rows:
        key_values = (phone, email.strip().lower())
        if conflicts := [
            inserted_by[value] for value in key_values if value in inserted_by
        ]:
            expected.append((seq, min(conflicts)))
        else:
            inserted_by.update(dict.fromkeys(key_values, seq))
    table = Table(
        "people",
        (
            Field("phone", "bigint", required=True),
            Field("email", "string", unique=True),
        ),
    )
    df = create_df(
        spark, "place bigint, phone bigint, email string", chain_rows + hot_key_rows
    )
    assert_rows_equal(
        sequential.find_sequential_insert_conflicts(df, table.keys, "place"), expected
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_signature_blocking_finds_all_fuzzy_pairs_at_any_length(spark, dice):
    def add_typos(text: str) -> str:
        for _ in range(dice.randint(0, 2)):
            pos = dice.randint(0, len(text))
            text = (
                text[:pos]
                + dice.choice(["", "a", "𐐨"])
                + text[pos + dice.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(dice.choices("abя𐐨", k=length))
        for length in (1, 3, 8, 31, 32, 33, 34, 35, 50)
    ]
    texts = sorted({add_typos(text) for text in originals for _ in range(25)})
    assert len(texts) > pairs.MAX_ALL_PAIRS_BLOCK_SIZE
    candidates = [
        (a, b) for a, b in combinations(texts, 2) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (1, a, b, distance)
        for a, b in candidates
        if (distance := edit_distance(a, b)) <= 2
    ]
    df = create_df(
        spark,
        "block int, text string",
        [(1, text) for text in texts * 2] + [(2, texts[0]), (1, None)],
    )
    assert_rows_equal(pairs.find_fuzzy_pairs(df, ["block"], "text", 2), expected)


def test_tiled_expansion_emits_each_member_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIZE", 4)
    members_df = create_df(
        spark, "group int, member int", [(n // 20, n) for n in range(43)]
    )
    group_pairs_df = create_df(spark, "group_a int, group_b int", [(0, 0), (1, 2)])
    expected = [
        *combinations(range(20), 2),
        *((a, b) for a in range(20, 40) for b in range(40, 43)),
    ]
    assert_rows_equal(
        pairs.expand_group_pairs(group_pairs_df, members_df).select("a", "b"), expected
    )


def test_cooccurrence_counts_hot_group_without_expanding_its_pairs(
    spark, dice, monkeypatch
):
    monkeypatch.setattr(pairs, "TILE_SIZE", 2)
    small_groups = {(dice.randint(1, 30), dice.randint(0, 25)) for _ in range(90)}
    member_groups = defaultdict(set)
    for group, member in small_groups:
        member_groups[member].add(group)
    counts = [
        (a, b, len(member_groups[a] & member_groups[b]) + 1)
        for a, b in combinations(sorted(member_groups), 2)
    ]
    # Expanding this group into pairs would produce twenty billion rows.
    hot_group_df = spark.range(200_000).select(lit(0), "id")
    df = create_df(spark, "grp int, member bigint", small_groups).union(hot_group_df)
    assert_rows_equal(
        pairs.find_cooccurring_pairs(df, "grp", "member"),
        [pair for pair in counts if pair[2] >= 2],
    )


def test_nest_in_parts_preserves_children_and_bounds_array_size(spark):
    numbers = [(1, n) for n in range(300)] + [(2, 0), (9, 0), (None, 0)]
    words = [(1, f"w{n}") for n in range(100)]
    children = {
        "numbers": create_df(spark, "id int, number int", numbers),
        "words": create_df(spark, "id int, word string", words),
    }
    nested = collect_rows(
        nest_in_parts(create_df(spark, "id int", zip([1, 2, 3])), "id", children, 40)
    )
    assert sorted(row[:2] for row in nested) == [
        *((1, part) for part in range(10)),
        (2, 0),
        (3, 0),
    ]
    assert max(len(row[2]) + len(row[3]) for row in nested) < 80
    assert_rows_equal(
        [(row[0], number) for row in nested for number in row[2]], numbers[:-2]
    )
    assert_rows_equal([(row[0], word) for row in nested for word in row[3]], words)
