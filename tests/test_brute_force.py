"""Jobs without SQL checked against straightforward Python versions of the same rules."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sessioncast.operators import sessions as SS


def brute_sessions(rows: list[tuple[str, int]], gap: int = 1200) -> dict[tuple[str, int], int]:
    """Session id of each (user, second) by walking each user's distinct seconds in order."""
    out: dict[tuple[str, int], int] = {}
    for user in {u for u, _ in rows}:
        seconds = sorted({s for u, s in rows if u == user})
        sid, prev = 0, None
        for s in seconds:
            if prev is None or s - prev > gap:
                sid += 1
            out[(user, s)] = sid
            prev = s
    return out


plays_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=3 * 86400)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=plays_strategy, bucket=st.sampled_from([60, 600, 3600, 86400]), split_hot=st.booleans())
def test_session_ids_match_brute_force(spark, rows, bucket, split_hot):
    df = spark.createDataFrame(rows, "user_id string, sec long").repartition(3)
    hot = spark.createDataFrame([("a",)], "user_id string") if split_hot else None
    got = SS.assign_session_ids(df, "user_id", "sec", bucket_seconds=bucket, hot=hot).collect()
    expected = brute_sessions(rows)
    assert len(got) == len(rows)
    assert all(r.session_id == expected[(r.user_id, r.sec)] for r in got)
    totals = {r.user_id: r.total_sessions for r in SS.session_totals(SS.session_fragments(df, "user_id", "sec", bucket_seconds=bucket), "user_id").collect()}
    assert totals == {u: max(v for (uu, _), v in expected.items() if uu == u) for u in totals}


def brute_split(line: str) -> list[str | None]:
    """The six play fields of one line, by walking it character by character."""
    if line.endswith("\r"):
        line = line[:-1]
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            close = line.find('"', i + 1)
            if close < 0:
                fields.append(line[i + 1 :] or None)
                break
            end = line.find("\t", close + 1)
            end = n if end < 0 else end
            fields.append((line[i + 1 : close] + line[close + 1 : end]) or None)
        else:
            end = line.find("\t", i)
            end = n if end < 0 else end
            fields.append(line[i:end] or None)
        if end >= n:
            break
        i = end + 1
    fields = fields[:6]
    return fields + [None] * (6 - len(fields))
