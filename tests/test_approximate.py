"""Approximate queries checked against exact brute-force answers."""

from cumulus.plans import hosts, users


def test_approximate_visitors_within_five_percent(spark, duck, sf_small):
    exact = dict(((h, d), n) for h, d, n in duck.execute(
        "SELECT host, CAST(event_time AS DATE), count(DISTINCT user_id) FROM web_events "
        "WHERE host IS NOT NULL GROUP BY 1, 2").fetchall())
    approx = hosts.host_daily_visitors_approx(spark, sf_small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        n = exact[(r.host_name, r.activity_date)]
        assert (r.approx_visitors == 0) == (n == 0)
        assert abs(r.approx_visitors - n) <= 0.05 * n


def test_approximate_daily_users_within_five_percent(spark, duck, sf_small):
    exact = dict(duck.execute(
        "SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM web_events "
        "WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    approx = users.daily_active_users_approx(spark, sf_small).collect()
    assert {r.activity_date for r in approx} == set(exact)
    for r in approx:
        assert abs(r.approx_users - exact[r.activity_date]) <= 0.05 * exact[r.activity_date]
