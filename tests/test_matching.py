"""Test the matchers against brute-force implementations. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from forecourt.matching import fuzzy, identity, typos
from forecourt.operators import components
from forecourt.operators.signatures import explode_edit_patterns
from forecourt.operators.skew import lookup
from forecourt.session import materialize, create_small_df
from tests.helpers import (
    ADDRESS_SCHEMA,
    RAW_CUSTOMER_SCHEMA,
    row_multiset,
    connect_duckdb,
    collect_sorted,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def add_typos(rng: random.Random, word: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(word) + 1)
        inserted = rng.choice(["", "A", ":", "\U0001f3e0"])
        word = word[:pos] + inserted + word[pos + rng.randrange(2) :]
    return word


@pytest.mark.parametrize("edits", [1, 2])
def test_strings_share_edit_pattern_iff_within_edit_distance(spark, edits):
    words = [
        "".join(chars) for length in range(5) for chars in product("1:é", repeat=length)
    ]
    patterns_df = explode_edit_patterns(
        create_small_df(spark, zip(words), "word string"), "word", edits
    )
    patterns = {word: set() for word in words}
    for word, pattern in patterns_df.collect():
        patterns[word].add(pattern)
    for left, right in product(words, words):
        assert bool(patterns[left] & patterns[right]) == (
            edit_distance(left, right) <= edits
        )


def count_joined_rows(monkeypatch, module) -> list[int]:
    """Patch the module's ``lookup`` to record the output row count of each join."""
    row_counts = []

    def lookup_spy(*args):
        joined_df = lookup(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(module, "lookup", lookup_spy)
    return row_counts


def test_long_names_with_common_prefix_avoid_join_explosion(spark, monkeypatch):
    rng = random.Random(3)
    row_counts = count_joined_rows(monkeypatch, typos)
    suffixes = ["".join(rng.choices("ABCDEFGH", k=22)) for _ in range(1000)]
    names = [f"KABUPATEN ADMINISTRASI {suffix}" for suffix in suffixes]
    cities = [*names * 5, *[name[:30] + name[31:] for name in names]]
    suggestions_df = typos.suggest_city_corrections(
        create_small_df(spark, zip(cities), "city string")
    )
    assert collect_sorted(suggestions_df, "suggestion") == sorted(names)
    assert sum(row_counts) < 30 * len(names)


@pytest.mark.parametrize("crowd", [1, 8])
def test_city_suggestions_equal_brute_force_for_names_of_any_length(
    spark, small_hot_keys, monkeypatch, crowd
):
    monkeypatch.setattr(typos, "CROWD", crowd)
    rng, counts = random.Random(4), Counter()
    for length in (1, 3, 9, 39, 41, 120):
        name = "".join(rng.choices("ABC ", k=length))
        for _ in range(14):
            counts[add_typos(rng, name, rng.randrange(4))] += rng.choice([1, 1, 5, 25])
    cities_df = create_small_df(spark, zip([*counts.elements(), None]), "city string")
    del counts[""]

    expected = []
    for city, count in counts.items():
        candidates = [
            c for c in counts if counts[c] >= 5 * count and abs(len(c) - len(city)) < 9
        ]
        ranked = sorted(
            (edit_distance(city, other), -counts[other], other) for other in candidates
        )
        if ranked and ranked[0][0] <= 2:
            distance, _, best_match = ranked[0]
            expected.append((city, best_match, distance, count, counts[best_match]))
    assert len(expected) > 20
    assert collect_sorted(typos.suggest_city_corrections(cities_df)) == sorted(expected)


def test_vin_matches_equal_brute_force(spark, small_hot_keys):
    rng = random.Random(6)

    def generate_rows(count):
        vins = ["".join(rng.choices("abCé ", k=rng.randrange(4))) for _ in range(count)]
        return [(vin, rng.choice([None, 1, 2, 3])) for vin in [*vins, None]]

    sales = generate_rows(40)
    visits = generate_rows(150) + [("zab", customer_id) for customer_id in range(100)]
    sold, serviced = (
        [(v.upper(), c) for v, c in rows if v is not None] for rows in (sales, visits)
    )
    visit_counts = Counter(vin for vin, _ in serviced)
    expected = [
        (
            vin,
            sold_vin,
            visit_counts[vin],
            any((vin, c) in serviced and (sold_vin, c) in sold for c in (1, 2, 3)),
        )
        for vin in visit_counts.keys() - dict(sold).keys()
        for sold_vin in dict(sold)
        if len(vin) == len(sold_vin) and sum(a != b for a, b in zip(vin, sold_vin)) == 1
    ]
    schema = "vin string, customer_id bigint"
    tables = [create_small_df(spark, rows, schema) for rows in (sales, visits)]
    assert collect_sorted(typos.find_vin_typo_matches(*tables)) == sorted(expected)


def test_connected_components_for_chain_star_and_pair_graphs(spark, small_hot_keys):
    groups = [
        range(300),
        range(1000, 1400),
        *[range(n, n + 2) for n in range(2000, 2020, 2)],
    ]
    edges = [(node, node + 1) for node in range(299)]
    edges += [(node, group[-1]) for group in groups[1:] for node in group]
    labels_df = components.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    members = {}
    for node, component in collect_sorted(labels_df):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [list(group) for group in groups]


def test_catch_all_ids_are_linked_without_cross_joining_names_and_dates(
    spark, monkeypatch
):
    def make_rows(id_, names, years):
        return [
            (id_, f"Name {name}", f"{year}-01-01", None)
            for name, year in zip(names, years)
        ]

    customers = make_rows(1, range(500), range(1000, 1500))
    customers += make_rows(2, range(499, 999), range(1499, 1999))
    customers += make_rows(3, range(999), range(3000, 3999))
    customers += (
        make_rows(4, [7], [1300])
        + make_rows(5, [7], [1700])
        + make_rows(6, [5000], [1300])
    )
    row_counts = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(identity, "materialize", materialize_spy)
    master_ids_df = identity.master_ids(
        create_small_df(spark, customers, RAW_CUSTOMER_SCHEMA),
        create_small_df(spark, [], ADDRESS_SCHEMA),
    )
    assert collect_sorted(master_ids_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 1, 3),
        (5, 5, 1),
        (6, 6, 1),
    ]
    assert max(row_counts) <= len(customers)


def test_company_branches_with_same_name_avoid_join_explosion(spark, monkeypatch):
    row_counts = count_joined_rows(monkeypatch, identity)
    customers = [(id_, "PT Sama", None, None) for id_ in range(100)]
    addresses = [
        (0, id_, f"JL. {id_ // 2} NO. {number}", "KOTA", None, None)
        for id_, number in product(range(100), range(140))
    ]
    master_ids_df = identity.master_ids(
        create_small_df(spark, customers, RAW_CUSTOMER_SCHEMA),
        create_small_df(spark, addresses, ADDRESS_SCHEMA),
    )
    assert collect_sorted(master_ids_df) == [
        (id_, id_ // 2 * 2, 2) for id_ in range(100)
    ]
    assert max(row_counts) <= len(addresses)


def find_fuzzy_pairs(spark, profiles: dict):
    """Find probable duplicates in a mapping of customer ID to (name, birth date, street)."""
    customers = [(id_, name, dob, None) for id_, (name, dob, _) in profiles.items()] * 2
    addresses = [
        (id_, id_, street, None, None, None) for id_, (*_, street) in profiles.items()
    ]
    return fuzzy.find_probable_duplicates(
        create_small_df(spark, customers, RAW_CUSTOMER_SCHEMA),
        create_small_df(spark, addresses, ADDRESS_SCHEMA),
    )


def log_odds(left: tuple, right: tuple) -> float:
    def deletion_variants(text):
        return {text[:pos] + text[pos + 1 :] for pos in range(len(text) + 1)}

    def names_are_close(a, b):
        x, y = set(a.split()), set(b.split())
        return deletion_variants(a) & deletion_variants(b) or len(x ^ y) <= 1 < len(
            x & y
        )

    def dates_are_close(a, b):
        return (
            sum(x != y for x, y in zip(a, b)) == 1 or a == f"{b[:4]}-{b[8:]}-{b[5:7]}"
        )

    def streets_are_close(a, b):
        x, y = set(a.split()), set(b.split())
        return max(len(x - y), len(y - x)) <= 1 and len(x & y) >= 3

    def get_comparison_level(a, b, are_close):
        if None in (a, b):
            return "unknown"
        return "same" if a == b else "close" if are_close(a, b) else "different"

    levels = map(
        get_comparison_level,
        left,
        right,
        (names_are_close, dates_are_close, streets_are_close),
    )
    return fuzzy.PRIOR + sum(
        w[level] for w, level in zip(fuzzy.WEIGHTS.values(), levels)
    )


def test_fuzzy_clusters_equal_brute_force(spark):
    rng = random.Random(11)
    shared_street = "JL MAWAR NO 1"
    profiles = {
        1: ("BUDI SANTOSO", "1960-05-05", shared_street),
        2: ("BUDI SANTOSO", "1990-01-12", shared_street),
        3: ("BUDI SANTOSA", "1990-01-13", shared_street),
    }
    for household in range(150):
        surname = "".join(rng.choices("KLMNOPRS", k=9))
        names = [
            f"{first_name} {surname}"
            for first_name in ("AYU", "AYO", "AYU NUR", "AYU SRI", "BIMA")
        ]
        birth_dates = [
            None,
            "1990-03-04",
            "1990-04-03",
            "1990-03-05",
            "1991-03-05",
            "1955-12-30",
        ]
        streets = [None, f"JL {surname} NO 1", f"JL {surname} NO 2", f"GG {surname}"]
        for member in range(4):
            profiles[10 + 4 * household + member] = tuple(
                map(rng.choice, (names, birth_dates, streets))
            )

    def build_clusters(pairs):
        clusters = {id_: frozenset([id_]) for id_ in profiles}
        for a, b in pairs:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
        return set(clusters.values())

    brute_force_pairs = {
        (b, a)
        for a, b in combinations(profiles, 2)
        if log_odds(profiles[a], profiles[b]) >= 0
    }
    pairs = set(
        row_multiset(find_fuzzy_pairs(spark, profiles), "customer_id", "match_id")
    )
    assert (
        (3, 2) in pairs
        and pairs <= brute_force_pairs
        and build_clusters(pairs) == build_clusters(brute_force_pairs)
    )


def test_fuzzy_pair_count_is_linear_for_identical_profiles(spark):
    profiles = dict.fromkeys(
        range(2000), ("Ayu Lestari", "1990-03-04", "JL. MAWAR NO. 1")
    )
    assert row_multiset(find_fuzzy_pairs(spark, profiles), "match_id") == {(0,): 1999}


def test_fuzzy_matching_tolerates_typos_but_rejects_relatives_and_name_collisions(
    spark,
):
    profiles = {
        1: ("Ayu Lestari", "1990-03-04", "JL. MAWAR NO. 1, RT 2"),
        2: ("AYU  LESTÁRY", "04/03/1990", "GG. LAIN 9"),
        3: ('Lestari "Yu" Ayu', None, "Jl Mawar No 1 RT 2"),
        4: ("Ayu Lestari", "1990-04-03", None),
        5: ("Ayu Lestari", "kosong", "JALAN MAWAR NO. 1, RT 2"),
        6: ("Ayu Lestari", "1961-11-20", "JL. MAWAR NO. 1, RT 2"),
        7: ("Ayu Lestari", "1975-07-17", "JL. JAUH 5"),
        8: ("Bayu Pratama", "1990-03-04", "JL. MAWAR NO. 1, RT 2"),
        9: ("Citra Dewi", "1900-01-01", None),
        10: ("Citra Dewi", "1900-01-01", ""),
        11: (None, "1990-03-04", "JL. MAWAR NO. 1, RT 2"),
    }
    # Customers 3 and 5 have no birth date, so they match 1 and 6 (same name, older) equally well.
    assert collect_sorted(find_fuzzy_pairs(spark, profiles).drop("score")) == [
        (2, 1, "close", "same", "different"),
        (3, 1, "close", "unknown", "same"),
        (4, 1, "same", "close", "unknown"),
        (5, 1, "same", "unknown", "close"),
        (6, 3, "close", "unknown", "same"),
        (6, 5, "same", "unknown", "close"),
    ]


def test_fuzzy_matching_finds_injected_duplicates_at_realistic_scale(spark, data_root):
    source = data_root / "sf0.01"
    rng = random.Random(8)
    originals = connect_duckdb(source).sql("""
        SELECT id, any_value(name), any_value(dob) FROM customers_raw GROUP BY id
        HAVING count(*) = 1 AND length(any_value(name)) BETWEEN 8 AND 40
           AND regexp_full_match(any_value(dob), '19[5-9]\\d-0\\d-1\\d') AND id IS NOT NULL
        ORDER BY id
        """)
    injected_rows = [
        (id_ + 10**9, add_typos(rng, name, 1), dob, None)
        for id_, name, dob in originals.fetchall()
    ]
    customers_df = spark.read.parquet(str(source / "customers_raw.parquet"))
    pairs_df = fuzzy.find_probable_duplicates(
        customers_df.union(create_small_df(spark, injected_rows, RAW_CUSTOMER_SCHEMA)),
        spark.read.parquet(str(source / "customer_address.parquet")),
    )
    matched_ids = {
        customer_id for (customer_id,) in row_multiset(pairs_df, "customer_id")
    }
    detected_ids = matched_ids & {row[0] for row in injected_rows}
    assert len(injected_rows) > 300 and len(detected_ids) >= 0.99 * len(injected_rows)
    # About 4% of the IDs in the sample are duplicate registrations.
    assert (
        0.02
        < len(matched_ids - detected_ids) / customers_df.select("id").distinct().count()
        < 0.05
    )
