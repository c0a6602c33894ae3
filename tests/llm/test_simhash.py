"""SimHash groups against brute force over made-up texts and fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from alertwell.llm import simhash
from alertwell.llm.simhash import fingerprint, fingerprint_links, keep_one_per_group, near_duplicate_groups
from alertwell.operators.components import component_labels


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, max_bits):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_equals_the_plain_definition():
    rng = random.Random(2)
    texts = ["", " \n", "One", "É É a\x1cb B", "a b c d", "a b c d e", " ".join(rng.choices(["x", "Y", "zz", "ü"], k=700))]
    assert [fingerprint(t, 4) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("tile", [4, simhash.TILE])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for seed in [*prints][:12]:
        for _ in range(12):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(seed)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    got = {r.id: r.component for r in component_labels(fingerprint_links(df, 4)).collect()}
    want = groups_of([*prints], 4)
    assert len({got.get(signed[p], signed[p]) for p in prints}) == len(set(want.values()))
    assert all(len({got.get(signed[p], signed[p]) for p in prints if want[p] == w}) == 1 for w in set(want.values()))


def test_groups_and_survivors(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text + " more"), (9, text.upper()), (1, None), (2, ""), (2, ""), (7, "quite another text"), (None, "alone here now")]
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, copies string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(df).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (2, 1), (7, 7), (None, None)], key=str)
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 1, 7, None], key=str)
    again = keep_one_per_group(df.unionByName(df))
    assert sorted((r.doc_id for r in again.where("doc_id IS NOT NULL").collect())) == [1, 3, 7]
    assert near_duplicate_groups(df.limit(0)).collect() == [] and keep_one_per_group(df.limit(0)).collect() == []


def test_rows_with_null_or_repeated_ids_are_deduplicated(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, one), (1, two), (2, one), (3, two), (None, two), (None, three), (None, three), (1, one)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, two), (None, three)], key=str)
