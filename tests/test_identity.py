from leadflow.operators.graph import smaller_labels
from leadflow.plans import identity as ID
from tests.compare import duck


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for lead, keys in rows:
        parent.setdefault(lead, lead)
        for k in keys:
            if k in owner:
                a, b = find(lead), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = lead
    return {lead: find(lead) for lead in parent}


def brute_force(base_dir):
    rows = duck(base_dir).execute("""
        SELECT id, student_id, coalesce(regexp_replace(right(phone, 10), '[^0-9]', '', 'g'), ''),
               coalesce(lower(email), '') FROM leads""").fetchall()
    keyed = [(i, [("s", s)] + ([("p", p)] if p else []) + ([("e", e)] if e else [])) for i, s, p, e in rows]
    comp = union_find(keyed)
    students = {i: s for i, s, _, _ in rows}
    members = {}
    for lead, c in comp.items():
        members.setdefault(c, []).append(lead)
    return {lead: (min(members[c]), len(members[c]), len({students[x] for x in members[c]}))
            for lead, c in comp.items()}


def test_clusters_match_union_find(spark, base_dir):
    got = {r.lead_id: (r.cluster_id, r.cluster_size, r.students)
           for r in ID.student_identity_clusters(spark, base_dir).collect()}
    assert got == brute_force(base_dir)


def test_chain_links_transitively(spark):
    # Made-up contacts for the test: A-B share a phone, B-C an email, D is alone, E has blanks only.
    rows = [(1, 10, "+91 98765-43210", "a@x.io"), (2, 20, "98765 43210", "B@X.IO"),
            (3, 30, None, "b@x.io"), (4, 40, "111", "d@x.io"), (5, 50, "", None), (6, 60, None, "")]
    leads = spark.createDataFrame(rows, "id long, student_id long, phone string, email string")
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in ID.student_identity_clusters_of(leads).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_labels_are_never_broadcast(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b")], "node long, key string")
    labels = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "node long, label long")
    leads = spark.createDataFrame([(1, 10, "1", None)], "id long, student_id long, phone string, email string")
    # limits make the tables look small, as a compressed file does
    for rows in (smaller_labels(members.limit(4), labels.limit(3)), ID.student_identity_clusters_of(leads.limit(1))):
        rows.collect()
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {r.node: r.label for r in smaller_labels(members, labels).collect()} == {1: 1, 2: 1, 3: 1}
