"""Generated record sets: the breaker changelog against a plain-Python model
(null and literal 'None' tokens, case and space variants, numeric tokens,
window boundaries, thresholds met exactly)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewatch.plans.breaker import BreakerConfig, breaker_changelog
from ratewatch.operators.windows import timed_tokens

T0 = 1_704_067_200_000_000  # 2024-01-01 00:00:00 UTC in microseconds
TOKENS = st.sampled_from([None, "None", "a", "A", " a", "", "7"])
RECORD = st.tuples(TOKENS, st.integers(min_value=0, max_value=3 * 60_000_000 + 1), st.booleans())


def _model(records, config):
    size = config.window_minutes * 60
    db, dev = {}, {}
    for token, us, _ in records:
        sec = us // 1_000_000
        w = sec - sec % size
        d = db.setdefault(w, [0, -1])
        d[0] += token is not None
        d[1] = max(d[1], sec)
        key = (w, "None" if token is None else token)
        side = dev.setdefault(key, {"null": [0, -1], "tok": [0, -1]})["null" if token is None else "tok"]
        side[0] += 1
        side[1] = max(side[1], sec)
    rows = set()
    for w, (n, t) in db.items():
        rows.add(("db", w, w + size, n, n > config.db_threshold, t, t + config.ttl_seconds))
    for (w, key), sides in dev.items():
        nn, tn = sides["null"]
        nt, tt = sides["tok"]
        n, t = (nn, tn) if (nn > nt or (nn == nt and tn > tt)) else (nt, tt)
        rows.add((f"device#{key}", w, w + size, n, n > config.device_threshold, t, t + config.ttl_seconds))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=40), st.integers(0, 4), st.integers(0, 3), st.sampled_from([1, 2]))
def test_changelog_matches_model(spark, records, db_threshold, device_threshold, minutes):
    config = BreakerConfig(window_minutes=minutes, db_threshold=db_threshold, device_threshold=device_threshold)
    rows = []
    for token, us, numeric in records:
        # Made-up payloads; a digit token is sometimes sent as a JSON number.
        value = int(token) if (numeric and token is not None and token.isdigit()) else token
        payload = json.dumps({"device_token": value, "data": []}) if token is not None else '{"data": []}'
        rows.append((payload, T0 + us))
    df = spark.createDataFrame(rows, "payload string, us long").selectExpr("payload", "timestamp_micros(us) AS arrival_ts")
    got = {tuple(r) for r in breaker_changelog(timed_tokens(df), config).collect()}
    want = {(i, T0 // 1_000_000 + w, T0 // 1_000_000 + e, n, f, T0 // 1_000_000 + t, T0 // 1_000_000 + x)
            for i, w, e, n, f, t, x in _model(records, config)}
    assert got == want
