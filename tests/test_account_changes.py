"""Sign-up admission and profile edits against serial Python models."""

import pytest
from rxflow.plans import jobs
from tests.models import serial_profiles, serial_registrations


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_register_accounts_matches_serial_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.request_id: (r.seq, r.username, r.outcome) for r in jobs.register_accounts(spark, folder).collect()}
    assert got == serial_registrations(folder)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_update_profiles_matches_serial_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.request_id: tuple(r)[1:] for r in jobs.update_profiles(spark, folder).collect()}
    want = serial_profiles(folder)
    bad = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert set(got) == set(want) and not bad, list(bad.items())[:5]
