"""Test connected components, dense cores, mutual reinforcement and set similarity against brute force."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil
from random import Random
from unittest.mock import Mock

import pytest

from namepoll import VoteRules
from namepoll.definitions import load_sql_definition
from namepoll.operators import graphs, similarity
from namepoll.operators.graphs import connected_components, find_dense_cores
from namepoll.operators.similarity import find_similar_groups, find_similar_pairs
from namepoll.plans.manipulation import approx_companion_domains
from namepoll.plans.method import dense_voting_core, mutual_reinforcement_scores
from tests.support import assert_same_rows, create_dataframe, run_sql


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_core(pairs, min_clients, min_domains):
    initial_client_counts, remaining, previous = (
        Counter(domain for domain, _ in set(pairs)),
        set(pairs),
        None,
    )
    while remaining != previous:
        previous = remaining
        client_counts, domain_counts = Counter(
            domain for domain, _ in remaining
        ), Counter(ip for _, ip in remaining)
        remaining = {
            (d, ip)
            for d, ip in remaining
            if client_counts[d] >= min_clients and domain_counts[ip] >= min_domains
        }
    return [
        (min_domains, domain, count, initial_client_counts[domain])
        for domain, count in client_counts.items()
    ]


def brute_force_similar_pairs(sets, min_size, threshold):
    eligible_owners = sorted(owner for owner in sets if len(sets[owner]) >= min_size)
    for a, b in combinations(eligible_owners, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        ):
            yield a, b, intersection_size, intersection_size / union_size


def generate_near_duplicate_sets(rng, base_sets, num_copies):
    """Generate copies of each base set, some exact and some with a few items changed."""
    sets = {}
    for base in base_sets:
        for _ in range(num_copies):
            retained = rng.sample(list(base), len(base) - rng.choice([0, 0, 1, 2, 3]))
            added = rng.sample(range(400), rng.choice([0, 1, 1, 2]))
            sets[f"owner{len(sets)}"] = {*retained, *added}
    return sets


def create_membership_df(spark, sets):
    rows = [(1, owner, item) for owner, items in sets.items() for item in items]
    return create_dataframe(spark, rows + rows[::7], "day int, owner string, item int")


def assert_high_recall_no_false_positives(actual, expected):
    actual, expected = [tuple(row) for row in actual], set(expected)
    assert expected and set(actual) <= expected and len(set(actual)) == len(actual)
    assert len(expected) - len(actual) <= ceil(len(expected) / 10)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = Random(1)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(999, leaf) for leaf in range(300, 500)] + [(7000, 7000), (5, 4), (4, 5)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(50)]
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    components_df = connected_components(
        create_dataframe(spark, edges, "a long, b long")
    )
    assert_same_rows(components_df.collect(), expected)


def test_dense_core_converges_after_cascading_removals(spark):
    core_edges = [
        (f"n{domain}", f"c{client}") for domain in range(3) for client in range(3)
    ]
    chain_edges = [
        (f"n{i + offset}", f"c{i + 1}") for i in range(2, 9) for offset in (0, 1)
    ]
    access_df = create_dataframe(
        spark, core_edges + chain_edges + chain_edges, "domain string, ip string"
    )
    expected = reference_core(core_edges + chain_edges, 2, 2)
    assert [domain for _, domain, _, _ in sorted(expected)] == ["n0", "n1", "n2"]
    assert_same_rows(find_dense_cores(access_df, 2, [2, 4]).collect(), expected)


def test_small_pruning_steps_do_not_rewrite_edges(spark, monkeypatch):
    core_edges = [
        (f"n{domain}", f"c{client}") for domain in range(20) for client in range(20)
    ]
    chain_edges = [
        (f"n{i + offset}", f"c{i + 1}") for i in range(19, 24) for offset in (0, 1)
    ]
    rewrite_spy = Mock(wraps=graphs._without_weak)
    monkeypatch.setattr(graphs, "_without_weak", rewrite_spy)
    monkeypatch.setattr(graphs, "_PART_LINKS", 100)
    cores_df = find_dense_cores(
        create_dataframe(spark, core_edges + chain_edges, "domain string, ip string"),
        2,
        [2],
    )
    assert_same_rows(cores_df.collect(), reference_core(core_edges + chain_edges, 2, 2))
    assert rewrite_spy.call_count == 2


def test_dense_voting_core(spark, supplied_dir):
    pairs = run_sql(
        supplied_dir,
        f"SELECT domain, ip FROM ({load_sql_definition('forward_access')})",
    )
    expected = reference_core(pairs, 15, 3) + reference_core(pairs, 15, 15)
    assert_same_rows(dense_voting_core(spark, supplied_dir).collect(), expected)


@pytest.mark.parametrize("passes", [1, 10])
def test_mutual_reinforcement_scores(strained_spark, awkward_dir, passes):
    votes = f"SELECT pdate, domain, ip, 7 - place, weight FROM ({load_sql_definition('exact_ballots')})"
    votes = run_sql(awkward_dir, f"{votes} WHERE place <= 6")
    trust = {(day, ip): weight for day, _, ip, _, weight in votes}
    score_history = []
    for _ in range(passes):
        raw_scores, weighted_scores, total_points = (
            defaultdict(float),
            defaultdict(float),
            Counter(),
        )
        for day, domain, ip, points, _ in votes:
            raw_scores[day, domain] += points * trust[day, ip]
        daily_max = {
            day: max(raw_scores[key] for key in raw_scores if key[0] == day)
            for day, _ in raw_scores
        }
        score_history.append(
            {key: score / daily_max[key[0]] for key, score in raw_scores.items()}
        )
        for day, domain, ip, points, weight in votes:
            weighted_scores[day, ip] += weight * points * score_history[-1][day, domain]
            total_points[day, ip] += points
        trust = {
            client: weighted_scores[client] / total_points[client]
            for client in total_points
        }

    rules = VoteRules(ballot_length=6)
    scores_df = mutual_reinforcement_scores(
        strained_spark, awkward_dir, rules=rules, passes=passes
    )
    assert_same_rows(
        scores_df.collect(),
        [(*key, score_history[0][key], score_history[-1][key]) for key in raw_scores],
    )


@pytest.mark.parametrize("copies_of_one_set", [0, 900])
def test_similar_groups_match_brute_force(strained_spark, copies_of_one_set):
    rng, threshold = Random(4), Fraction(4, 5)
    base_sets = [rng.sample(range(60), rng.randrange(8, 30)) for _ in range(25)]
    sets = generate_near_duplicate_sets(
        rng, base_sets + [range(500, 512)] * (copies_of_one_set // 6), 6
    )
    sets |= {
        f"chain{offset}": set(range(1000 + offset, 1009 + offset))
        for offset in range(20)
    }
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 8]
    groups = reference_components(
        eligible_owners,
        [pair[:2] for pair in brute_force_similar_pairs(sets, 8, threshold)],
    )
    groups_df = find_similar_groups(
        create_membership_df(strained_spark, sets),
        ["day"],
        "owner",
        "item",
        8,
        threshold,
    )
    expected = [(1, owner, min(group), len(group)) for owner, group in groups.items()]
    assert_same_rows(groups_df.collect(), expected)


def test_finds_similar_pairs_at_threshold_and_among_duplicates(strained_spark):
    rng, threshold = Random(6), Fraction(1, 2)
    sets = generate_near_duplicate_sets(
        rng, [rng.sample(range(400), 20) for _ in range(10)], 4
    )
    sets |= {f"copy{i}": set(range(600, 615)) for i in range(5)}
    for start in range(1000, 7000, 30):
        sets |= {
            f"half{offset}": set(range(offset, offset + 15))
            for offset in (start, start + 5)
        }
    pairs_df = find_similar_pairs(
        create_membership_df(strained_spark, sets), "owner", "item", 15, threshold
    )
    assert_high_recall_no_false_positives(
        pairs_df.collect(), brute_force_similar_pairs(sets, 15, threshold)
    )


def test_approx_companion_domains(spark, supplied_dir):
    expected = run_sql(supplied_dir, load_sql_definition("companion_domains"))
    assert_high_recall_no_false_positives(
        approx_companion_domains(spark, supplied_dir).collect(), expected
    )


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the number of distinct candidate pairs that each similarity join verifies."""
    candidate_counts = []
    original_verify = similarity._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.select("a", "b").distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    return candidate_counts


def test_large_dissimilar_sets_are_pruned_before_verification(spark, verified_pairs):
    rng, threshold = Random(7), Fraction(1, 2)
    sets = {f"owner{i}": set(rng.sample(range(2000), 900)) for i in range(200)}
    sets |= {f"twin{i}": sets[f"owner{i}"] - set(range(300)) for i in range(20)}
    pairs_df = find_similar_pairs(
        create_membership_df(spark, sets), "owner", "item", 15, threshold
    )
    assert_high_recall_no_false_positives(
        pairs_df.collect(), brute_force_similar_pairs(sets, 15, threshold)
    )
    assert sum(verified_pairs) < 30


def test_frequent_items_do_not_cause_join_explosion(spark, monkeypatch):
    rng = Random(8)
    threshold = Fraction(4, 5)
    join_row_counts = []
    original_join = similarity.tiled_join
    base_sets = [rng.sample(range(50), rng.randrange(8, 24)) for _ in range(3000)]
    sets = {f"base{i}": set(base) for i, base in enumerate(base_sets)}
    sets |= generate_near_duplicate_sets(rng, base_sets[:150], 2)

    def join_spy(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(similarity, "tiled_join", join_spy)
    groups_df = find_similar_groups(
        create_membership_df(spark, sets), ["day"], "owner", "item", 8, threshold
    )
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 8]
    groups = reference_components(
        eligible_owners,
        [pair[:2] for pair in brute_force_similar_pairs(sets, 8, threshold)],
    )
    expected = [(1, owner, min(group), len(group)) for owner, group in groups.items()]
    assert_same_rows(groups_df.collect(), expected)
    assert sum(join_row_counts) < 15 * len(sets)
