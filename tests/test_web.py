import datetime as dt

from seatline.operators.web import repair_attribution

T = dt.datetime
COLS = ("session_key string, user_pseudo_id string, session_start_at timestamp, raw_source string, raw_medium string, "
        "campaign string, gclid string, google_ads_campaign_name string, session_date date")


def s(key, user, start, src, med=None, camp=None, gclid=None, gname=None):
    return (key, user, start, src, med, camp, gclid, gname, start.date())


def test_phantom_inherits_within_thirty_whole_minutes(spark):
    base = T(2026, 5, 1, 12, 0, 0)
    rows = [
        s("a1", "a", base, "newsletter", "email", "spring"),
        s("a2", "a", base + dt.timedelta(minutes=30, seconds=59), "checkout.stripe.com", "referral"),
        s("b1", "b", base, "newsletter", "email", "spring"),
        s("b2", "b", base + dt.timedelta(minutes=31), "m.stripe.com", "referral"),
        s("c1", "c", base, "bing", "organic"),
        s("c2", "c", base + dt.timedelta(minutes=1), "accounts.google.com", "referral"),
        s("c3", "c", base + dt.timedelta(minutes=2), "accounts.google.com", "referral"),
        s("d1", "d", base, None, "organic", None, "gcl", "Brand"),
    ]
    got = {r["session_key"]: r for r in repair_attribution(spark.createDataFrame(rows, COLS)).collect()}
    assert (got["a2"]["source"], got["a2"]["medium"], got["a2"]["campaign"], got["a2"]["phantom_repaired"]) == (
        "newsletter", "email", "spring", True)
    assert (got["b2"]["source"], got["b2"]["medium"], got["b2"]["phantom_repaired"]) == ("(direct)", "(none)", False)
    assert got["c2"]["source"] == "bing"
    assert got["c3"]["source"] == "(direct)"  # the preceding session is itself a phantom
    assert (got["d1"]["source"], got["d1"]["medium"], got["d1"]["campaign"]) == ("google", "cpc", "Brand")
    assert not any(r["source"] in ("accounts.google.com", "checkout.stripe.com", "m.stripe.com") for r in got.values())
