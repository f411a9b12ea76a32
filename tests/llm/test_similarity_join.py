from itertools import combinations

from shoplens.llm.components import connected_components
from shoplens.llm.similarity_join import drop_near_duplicates, similarity_classes


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def brute_classes(rows):
    """Component and set size of each row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            top[root(i)] = root(j)
    found = []
    for i, (own, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root(j) == root(i) and rows[j][0] is not None]
        found.append((own, len(sets[i]), min(ids) if ids else None))
    return sorted(found, key=str)


def made_rows(prose):
    rows = [(i, prose(i, 5 + 7 * i % 90)) for i in range(60)]
    shared = prose(900, 30)
    for i in range(60, 140):  # near copies: some words changed, added or cut
        words = prose(i % 12, 40 + 5 * (i % 12)).split()
        words[i % len(words)] = f"changed{i}"
        if i % 3 == 0:
            words = words[i % 9:] + [f"more{i}"]
        rows.append((i, " ".join(words)))
    rows += [(200 + i, f"{shared} {prose(300 + i, 12)}") for i in range(25)]  # a passage in common
    rows += [(300 + i, "Exactly THE same\tshort text") for i in range(9)]
    rows += [(400, None), (401, ""), (402, " \n "), (403, "one"), (404, "ONE"), (405, "two words"), (None, "two words"), (None, None)]
    rows += [rows[3], rows[3], (3, prose(1, 12)), (500, prose(7, 4000)), (501, prose(7, 3990))]
    return rows


def test_classes_equal_those_of_all_pairs(spark, prose):
    rows = made_rows(prose)
    docs = spark.createDataFrame([(a, b, 1, 2) for a, b in rows], "doc_id long, text string, size int, record int").repartition(5)
    assert sorted(map(tuple, similarity_classes(docs).collect()), key=str) == brute_classes(rows)


def test_one_row_of_each_class_stays(spark, prose):
    rows = made_rows(prose)
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, class string").repartition(3)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [r.doc_id for r in kept.collect()]
    classes = brute_classes(rows)
    empty = [own for own, n, _ in classes if n == 0]
    assert sorted(map(str, found)) == sorted([*map(str, {c for _, n, c in classes if n}), *map(str, empty)])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_classes(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}
