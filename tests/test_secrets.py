import base64
import json

import pytest
from runlens.plans import account_reports as P
from tests.oracle import duckdb_rows

KEY = bytes(range(32))  # made-up test key


def envelope_problem(text):
    """Plain-Python model of the envelope check."""
    try:
        env = json.loads(text)
    except (TypeError, ValueError):
        return "not_json"
    if not isinstance(env, dict):
        return "not_json"
    v = env.get("v")
    if isinstance(v, bool) or not isinstance(v, (int, float)) or v != 1 or env.get("alg") != "aes-256-gcm":
        return "unsupported"
    for f in ("iv", "tag", "ct"):
        if env.get(f) in (None, ""):
            return "missing_field"
    sizes = {"iv": 12, "tag": 16, "ct": None}
    for f, size in sizes.items():
        val = env[f]
        if not isinstance(val, str):
            return "bad_encoding"
        try:
            raw = base64.b64decode(val, validate=True)
        except ValueError:
            return "bad_encoding"
        if size is not None and len(raw) != size:
            return "bad_encoding"
    return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_envelopes_matches_model(spark, request, folder):
    source = request.getfixturevalue(folder)
    _, rows = duckdb_rows(source, "SELECT id, encrypted_secrets_json FROM integration_credentials")
    got = {r.id: r for r in P.check_secret_envelopes(spark, source).collect()}
    assert len(got) == len(rows)
    for rid, text in rows:
        assert got[rid].problem == envelope_problem(text), text
        assert got[rid].ok == (got[rid].problem is None)
