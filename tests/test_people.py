"""People with several client ids, against a plain union-find."""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerline.operators.components import linked_groups
from ledgerline.plans.models import stg_clients
from ledgerline.plans.people import duplicate_people
from ledgerline.sources.raw import RAW_COLUMNS, read_raw
from rowcompare import sf_dir


def plain_groups(keys: dict[object, set[str]]) -> set[tuple[str, str, int]]:
    above: dict[str, str] = {}

    def top(x: str) -> str:
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for ids in keys.values():
        first, *others = ids
        for x in others:
            above[top(x)] = top(first)
    members = defaultdict(list)
    for x in list(above):
        members[top(x)].append(x)
    return {(x, min(m), len(m)) for m in members.values() if len(m) > 1 for x in m}


def test_equals_union_find_on_odd_tables(spark):
    clients = stg_clients(read_raw(spark, sf_dir("odd")).clients)
    keys = defaultdict(set)
    for r in clients.collect():
        if r.email and "@" in r.email:
            keys[r.email].add(r.client_id)
        if r.first_name and r.last_name and r.date_of_birth:
            keys[r.first_name.lower(), r.last_name.lower(), r.date_of_birth].add(r.client_id)
    assert {tuple(r) for r in duplicate_people(clients).collect()} == plain_groups(keys)


def test_what_links_and_what_does_not(spark):
    rows = [
        ("C3", "Ann", "Lee", "a@x.ca", "1980-01-01"), ("C2", "ANN ", "lee", None, "1980-01-01"), ("C1", "Bo", "Ray", " A@X.CA", None),
        ("C4", "", "Lee", "n/a", "1980-01-01"), ("C5", "", "Lee", "n/a", "1980-01-01"), ("C6", "Bo", "Ray", "", None), ("C7", "Al", "Fox", "f@x.ca", None), ("C7", "Al", "Fox", "f@x.ca", None),
    ]
    clients = spark.createDataFrame([(i, f, n, e, None, None, b, None) for i, f, n, e, b in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS["crm_clients"]))
    assert {tuple(r) for r in duplicate_people(stg_clients(clients)).collect()} == {("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3)}


def test_a_long_chain_is_one_group(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    links = [(f"{a:04}", f"{b:04}") for a, b in zip(order, order[1:])] + [("x", "y"), ("y", "x")]
    found = {tuple(r) for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {(f"{i:04}", "0000") for i in order} | {("x", "x"), ("y", "x")}
