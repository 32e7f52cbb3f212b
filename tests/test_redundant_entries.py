import random

import pytest
from oracle import check_against_sql

from tollgate.operators import privileges as pv
from tollgate.plans import privileges as pp


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_redundant_entries_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(pp.redundant_privilege_entries(spark, data_dir), data_dir, pp.REDUNDANT_PRIVILEGE_ENTRIES_SQL)


def test_redundant_entries_equal_removing_each_in_turn(spark):
    random.seed(11)
    types = {"c": "CATALOG", "d1": "DATABASE", "d2": "DATABASE", "t1": "TABLE", "t2": "VIEW", "t3": "TABLE"}
    parents = {"d1": "c", "d2": "c", "t1": "d1", "t2": "d1", "t3": "d2"}
    acts_as = {"ana": {"ana", "g", "h"}, "bo": {"bo", "h"}, "cy": {"cy"}}
    entries = {(random.choice(["ana", "bo", "cy", "g", "h", "empty"]), random.choice(["GRANT", "GRANT", "DENY"]),
                random.choice(["USAGE", "SELECT", "MODIFY"]), random.choice(list(types))) for _ in range(45)}

    def above(key):
        return {key} | (above(parents[key]) if key in parents else set())

    def outcomes(held):
        found = {}
        for user, names in acts_as.items():
            for key in ("t1", "t2", "t3"):
                use = {e for p, e, x, k in held if p in names and x == "USAGE" and k == parents[key]}
                for privilege in ("SELECT", "MODIFY"):
                    effects = {e for p, e, x, k in held if p in names and x == privilege and k in above(key)}
                    found[user, key, privilege] = ("denied" if "DENY" in effects else "no_grant" if not effects else "allowed" if use == {"GRANT"} else "no_usage")
        return found

    expected = {e for e in entries if outcomes(entries - {e}) == outcomes(entries)}
    members = spark.createDataFrame([("ana", "g"), ("g", "h"), ("bo", "h")], "member string, group_name string")
    people = spark.createDataFrame([(u, "USER") for u in acts_as] + [(g, "GROUP") for g in ("g", "h", "empty")], "principal_name string, kind string")
    objects = spark.createDataFrame([(k, t, parents.get(k)) for k, t in types.items()], "object_key string, object_type string, parent_key string")
    held = spark.createDataFrame([(p, e, x, types[k], k) for p, e, x, k in entries], "principal string, effect string, privilege string, object_type string, object_key string")
    rows = pv.redundant_entries(members, people, held, objects).collect()
    assert {(r.principal, r.effect, r.privilege, r.object_key) for r in rows} == expected and 0 < len(expected) < len(entries)
    assert {r.principal: r.user_count for r in rows} == {r.principal: sum(r.principal in names for names in acts_as.values()) for r in rows}
