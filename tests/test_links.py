"""Test the graph jobs against pure-Python reference implementations."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from tallyline.folders import Folder
from tallyline.operators.distances import compute_hop_distances
from tallyline.operators.graph import build_user_ip_edges
from tallyline.plans import links, risk_sql
from tallyline.sources.tables import read_table
from tallyline.workspace import Scratch, shared_folder
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import read_rows, write_tables


def read_user_ip_edges(data_dir):
    payments = read_rows(data_dir, "pay_events")
    return [
        (row["user_id"], row["ip"])
        for row in payments
        if row["user_id"] is not None and row["ip"]
    ]


def build_adjacency_list(data_dir):
    users_by_ip = defaultdict(set)
    adjacency = defaultdict(set)
    for user, ip in read_user_ip_edges(data_dir):
        users_by_ip[ip].add(user)
    for users in users_by_ip.values():
        for user in users:
            adjacency[user] |= users
    return dict(adjacency)


def hops_from(source, adjacency):
    hops, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in adjacency.get(user, set()) - hops.keys():
            hops[neighbour] = hops[user] + 1
            queue.append(neighbour)
    return hops


def test_rings_match_connected_components(spark, data_dir):
    adjacency = build_adjacency_list(data_dir)
    components = {user: hops_from(user, adjacency) for user in adjacency}
    expected = [
        (user, min(component), len(component)) for user, component in components.items()
    ]
    assert_same_rows(links.shared_ip_rings(spark, data_dir).collect(), expected)


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a path graph of 3000 users linked by shared IPs, with two fraud sources an even number of hops apart."""
    users = [f"u{number:04}" for number in random.Random(5).sample(range(3000), 3000)]
    common_fields = {"partition_no": 0, "arrival_ms": 0, "amount": 1.0, "event_time": 0}
    payments = [
        {
            "seq": 2 * index + offset + 1,
            "user_id": user,
            "ip": f"ip{index + offset}",
            **common_fields,
        }
        for index, user in enumerate(users)
        for offset in (0, 1)
    ]
    reviews = [
        {"pay_seq": seq, "reviewed_ms": 0, "is_fraud": True} for seq in (1, 2001)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"), pay_events=payments, pay_reviews=reviews
    )


def test_long_chain_forms_single_component(spark, chain_dir):
    expected = [(f"u{number:04}", "u0000", 3000) for number in range(3000)]
    assert_same_rows(links.shared_ip_rings(spark, chain_dir).collect(), expected)


def find_nearest_sources(data_dir, sources):
    adjacency = build_adjacency_list(data_dir)
    candidates_by_user = defaultdict(list)
    for source in sources:
        for user, hops in hops_from(source, adjacency).items():
            candidates_by_user[user].append((hops, source))
    return [(user, *min(candidates)) for user, candidates in candidates_by_user.items()]


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir", "chain_dir"]
)
def test_distances_use_nearest_source_and_break_ties_by_smallest_id(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    fraud_seqs = {
        row["pay_seq"] for row in read_rows(data_dir, "pay_reviews") if row["is_fraud"]
    }
    sources = {
        row["user_id"]
        for row in read_rows(data_dir, "pay_events")
        if row["seq"] in fraud_seqs
    } - {None}
    assert_same_rows(
        links.fraud_link_distance(spark, data_dir).collect(),
        find_nearest_sources(data_dir, sources),
    )


def test_contraction_preserves_distances_with_hubs_and_cycles(spark, awkward_dir):
    sources = sorted(build_adjacency_list(awkward_dir))[20::100]
    with Scratch(spark) as scratch:
        edges_df = scratch.keep(
            build_user_ip_edges(read_table(spark, awkward_dir, "pay_events"))
        )
        sources_df = spark.createDataFrame(
            [(source,) for source in sources], "user_id string"
        )
        actual = compute_hop_distances(
            edges_df, sources_df, scratch, plain_hops=1
        ).collect()
    assert_same_rows(actual, find_nearest_sources(awkward_dir, sources))


def test_propagated_scores_match_reference_iteration(spark, data_dir):
    alerted = {row[0] for row in run_sql(data_dir, risk_sql.RISK_ALERT_HISTORY)[1]}
    users_by_ip = defaultdict(list)
    ips_by_user = defaultdict(list)
    for user, ip in read_user_ip_edges(data_dir):
        users_by_ip[ip].append(user)
        ips_by_user[user].append(ip)
    scores = {user: float(user in alerted) for user in ips_by_user}
    for _ in range(10):
        ip_scores = {
            ip: fmean(scores[user] for user in users)
            for ip, users in users_by_ip.items()
        }
        scores = {
            user: 0.15 * (user in alerted) + 0.85 * fmean(map(ip_scores.get, ips))
            for user, ips in ips_by_user.items()
        }
    rows = links.risk_propagation_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(user, user in alerted) for user in scores]
    )
    assert {row.user_id: row.score for row in rows} == pytest.approx(scores, rel=1e-9)


def test_cleanup_retains_only_scratch_table_backing_result(spark, awkward_dir):
    shared_dir = Folder(spark, shared_folder(spark))
    existing_tables = set(shared_dir.matches("scratch-*/*"))
    rings_df = links.shared_ip_rings(spark, awkward_dir)
    (retained_table,) = set(shared_dir.matches("scratch-*/*")) - existing_tables
    assert all(retained_table in path for path in rings_df.inputFiles())
