"""Name clustering against a brute-force edit distance and union-find on made-up names."""

import itertools

from parklens.plans.quality import deletion_variants, near_duplicate_pairs, park_name_clusters

Y = "ParkName string, Region string, State string, Year string, RecreationVisits string"
M = ("ParkName string, UnitCode string, ParkType string, Region string, State string, Year string, "
     "Month string, RecreationVisits string")
A = ("park_states string, park_parkCode string, park_designation string, park_fullName string, "
     "park_url string, park_name string, id string, name string")
U = "row_index string, park_id string, full_name string, park_code string, states string"

# Made-up spellings: a chain whose ends are three edits apart, a pair, and loners.
NAMES = ["Sentinel Meridian", "Sentinel Meridan", "Sentinal Meridan", "Sentinal Maridan",
         "Bello Soven Bay", "Bello Sovan Bay ", "Short", "Shorts", "Ñandú Canyon", "Nandu Canyon",
         "Kalo Wilras Forks", "  kalo   WILRAS forks"]


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(keys, min_length=8, max_distance=2):
    keys = sorted(k for k in set(keys) if len(k) >= min_length)
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(keys, 2):
        if levenshtein(a, b) <= max_distance:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}


def test_clusters_match_brute_force(spark):
    yearly = spark.createDataFrame([(n, "R", "S", "2000", "1") for n in NAMES[:6]], Y)
    monthly = spark.createDataFrame([(n, "U", "P", "R", "S", "2000", "1", "1") for n in NAMES[6:]], M)
    acts = spark.createDataFrame([], A)
    units = spark.createDataFrame([], U)
    got = {r.name_key: (r.cluster_id, r.cluster_size)
           for r in park_name_clusters(yearly, monthly, acts, units).collect()}
    keys = [" ".join(n.split()).lower() for n in NAMES]
    assert got == brute_force(keys)
    assert got["sentinel meridian"] == ("sentinal maridan", 4)


def test_deletion_variants_and_pairs(spark):
    keys = spark.createDataFrame([("abcdefgh",), ("abcdefgx",), ("abcdxxgh",), ("zzzzzzzzzz",), ("ab",)], "key string")
    variants = deletion_variants(keys, 2, 3)
    per_key = {r.key: r.n for r in variants.groupBy("key").count().withColumnRenamed("count", "n").collect()}
    # 1 + 8 + 28 variants for 8 distinct letters; a run of one letter gives 3 distinct strings.
    assert per_key["abcdefgh"] == 37 and per_key["zzzzzzzzzz"] == 3 and "ab" not in per_key
    pairs = {(r.src, r.dst) for r in near_duplicate_pairs(keys, 2, 3).collect()}
    assert pairs == {("abcdefgh", "abcdefgx"), ("abcdefgh", "abcdxxgh")}
