"""The streaming session state: merging and incremental emission against a full recomputation."""

from __future__ import annotations

import random

import numpy as np

from sessioncast.streaming.sessions import changed_suffix, merge_sessions


def _full(seconds: list[int], gap: int = 1200) -> list[tuple[int, int, int]]:
    out: list[list[int]] = []
    for x in sorted(seconds):
        if out and x - out[-1][1] <= gap:
            out[-1][1] = x
            out[-1][2] += 1
        else:
            out.append([x, x, 1])
    return [tuple(o) for o in out]


def _daily(sessions: list[tuple[int, int, int]]) -> dict[int, int]:
    days: dict[int, int] = {}
    for start, end, _ in sessions:
        for d in range(start // 86400, end // 86400 + 1):
            days[d] = days.get(d, 0) + 1
    return days


def test_incremental_emission_matches_full_recount():
    rng = random.Random(1)
    for _ in range(40):
        plays = [rng.randint(0, 5 * 86400) for _ in range(rng.randint(1, 80))]
        rng.shuffle(plays)  # batches arrive in any order, so late plays merge or split ids
        cuts = sorted(rng.sample(range(1, len(plays) + 1), k=min(len(plays), rng.randint(1, 6))))
        state = None
        view_sessions: dict[int, tuple[int, int, int]] = {}
        view_daily: dict[int, int] = {}
        total = 0
        seen: list[int] = []
        start = 0
        for cut in cuts:
            batch = np.array(plays[start:cut], dtype=np.int64)
            start = cut
            if not len(batch):
                continue
            seen += batch.tolist()
            parts = [(batch, batch, batch, batch, np.ones(len(batch), dtype=np.int64))]
            if state is not None:
                parts.append(state)
            merged = merge_sessions(*[np.concatenate([p[i] for p in parts]) for i in range(5)], gap=1200)
            j, first_day = changed_suffix(state, merged)
            state = merged
            total = len(merged[0])
            for i in range(j, total):
                view_sessions[i + 1] = (int(merged[0][i]), int(merged[1][i]), int(merged[4][i]))
            emitted = [view_sessions[i + 1] for i in range(j, total)]
            for day, count in _daily(emitted).items():
                if day >= first_day:
                    view_daily[day] = count
        expected = _full(seen)
        assert [view_sessions[i] for i in range(1, total + 1)] == expected
        assert view_daily == _daily(expected)


def test_pre_merged_intervals_give_the_same_sessions():
    rng = random.Random(2)
    for _ in range(30):
        plays = np.array([rng.randint(0, 3 * 86400) for _ in range(rng.randint(1, 120))], dtype=np.int64)
        ones = np.ones(len(plays), dtype=np.int64)
        direct = merge_sessions(plays, plays, plays, plays, ones, gap=1200)
        chunks = np.array_split(plays, rng.randint(1, 5))
        partial = [merge_sessions(c, c, c, c, np.ones(len(c), dtype=np.int64), gap=1200) for c in chunks if len(c)]
        combined = merge_sessions(*[np.concatenate([p[i] for p in partial]) for i in range(5)], gap=1200)
        for a, b in zip(direct, combined):
            assert a.tolist() == b.tolist()
