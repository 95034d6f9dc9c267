"""Queries without reference SQL, checked against brute-force Python
versions on the sample tables, or against their stated error bounds."""

import decimal
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from pubshare.functions import days
from pubshare.plans import jobs

from tests.support import data_dir, odd_dir

D = jobs.RUN_DAY
FOLDERS = {"sf0.01": lambda: data_dir("sf0.01"), "odd": odd_dir}


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def valid(day):
    try:
        days.validate_day(day)
        return True
    except (ValueError, TypeError):
        return False


@pytest.fixture(params=list(FOLDERS))
def folder(request):
    return FOLDERS[request.param]()


def test_penalty_reason_counts(spark, folder):
    pen = table(folder, "penalty_daily")
    pen = pen[pen["dt"].map(valid) & pen["reason"].notna()].drop_duplicates("penalty_id")
    fines, amounts = Counter(), defaultdict(decimal.Decimal)
    for _, r in pen.iterrows():
        for item in {piece.strip() for piece in r["reason"].split(";")} - {""}:
            key = (r["dt"][:6], item)
            fines[key] += 1
            if r["amount"] is not None and not pd.isna(r["amount"]):
                amounts[key] += r["amount"]
    got = {(r["month"], r["reason"]): (r["fines"], r["amount"])
           for r in jobs.penalty_reason_counts(spark, folder).collect()}
    want = {k: (n, amounts.get(k, decimal.Decimal(0))) for k, n in fines.items()}
    assert got == want


def _percent_text(num, den):
    if den is None or den == 0:
        return None
    value = (decimal.Decimal(100) * num / den).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    text = f"{value:.2f}"
    if text.endswith("0"):
        text = text[:-1]
    if text in ("-0.0",):
        text = "0.0"
    return text + "%"


def test_grade_share_text(spark, folder):
    rev = table(folder, "revenue_daily")
    window = days.trailing_days(D, 7)
    rev = rev[rev["dt"].isin(window)]
    want = {}
    for dt, g in rev.groupby("dt"):
        amounts = [a for a in g["amount"] if a is not None and not pd.isna(a)]
        total = sum(amounts, decimal.Decimal(0)) if amounts else None
        for grade in "abcd":
            part = sum((a for a, f in zip(g["amount"], g["fc_level"])
                        if f == grade and a is not None and not pd.isna(a)), decimal.Decimal(0))
            want[(dt, grade)] = _percent_text(part, total)
    got = {(r["dt"], r["grade"]): r["share_text"] for r in jobs.grade_share_text(spark, folder).collect()}
    assert got == want


def test_percent_text_examples(spark):
    rows = [("1", "8"), ("1", "2"), ("1", "3"), ("-41", "1000"), ("2", "3"), ("1", "0"), ("0", "5"),
            ("1", "200000"), ("-1", "-3")]
    df = spark.createDataFrame(rows, "n string, d string").selectExpr(
        "cast(n as decimal(18,2)) n", "cast(d as decimal(18,2)) d")
    from pubshare.functions.measures import percent_text
    got = [r[0] for r in df.select(percent_text("n", "d")).collect()]
    assert got == ["12.5%", "50.0%", "33.33%", "-4.1%", "66.67%", None, "0.0%", "0.0%", "33.33%"]


def _components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in links.values():
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for m in list(parent):
        groups[find(m)].add(m)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}


def _clusters(folder):
    rev, acc = table(folder, "revenue_daily"), table(folder, "account_daily")
    links = defaultdict(set)
    for p, u in zip(rev["passport"], rev["user_id"]):
        if p is not None and not pd.isna(p):
            links[("p", p)].add(int(u))
    for m, u in zip(acc["mobile"], acc["user_id"]):
        if m is not None and not pd.isna(m) and len(m) > 5:
            links[("m", m)].add(int(u))
    return _components(links)


def test_account_identity_clusters(spark, folder):
    want = _clusters(folder)
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"])
           for r in jobs.account_identity_clusters(spark, folder).collect()}
    assert got == want


def test_shared_identity_revenue(spark, folder):
    clusters = _clusters(folder)
    rev = table(folder, "revenue_daily").drop_duplicates("record_id")
    pen = table(folder, "penalty_daily").drop_duplicates("penalty_id")
    app = table(folder, "application_daily")
    punished = set(int(u) for u in app.loc[app["if_punish"] == 1, "user_id"])
    want = {}
    for user, (cid, size) in clusters.items():
        e, f, p = want.get(cid, (decimal.Decimal(0), decimal.Decimal(0), 0))
        e += sum((a for a in rev.loc[rev["user_id"] == user, "amount"] if a is not None and not pd.isna(a)),
                 decimal.Decimal(0))
        f += sum((a for a in pen.loc[pen["user_id"] == user, "amount"] if a is not None and not pd.isna(a)),
                 decimal.Decimal(0))
        want[cid] = (e, f, p + (user in punished))
    got = {r["cluster_id"]: (r["earned"], r["fined"], r["punished_accounts"])
           for r in jobs.shared_identity_revenue(spark, folder).collect()}
    sizes = {cid: size for cid, size in clusters.values()}
    assert {r["cluster_id"]: r["accounts"] for r in jobs.shared_identity_revenue(spark, folder).collect()} == sizes
    assert got == want


def test_account_name_variants(spark, folder):
    rev = table(folder, "revenue_daily")
    rev = rev[rev["user_name"].notna()]
    want = {}
    for user, g in rev.groupby("user_id"):
        raw = Counter(g["user_name"])
        if len(raw) < 2:
            continue
        normal = Counter()
        for name, n in raw.items():
            normal[unicodedata.normalize("NFKC", name).strip()] += n
        top = max(normal.values())
        best = min((k for k, v in normal.items() if v == top), key=lambda s: [ord(c) for c in s])
        want[int(user)] = (len(raw), len(normal), best)
    got = {r["user_id"]: (r["raw_names"], r["normal_names"], r["normal_name"])
           for r in jobs.account_name_variants(spark, folder).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark):
    folder = data_dir("sf0.01")
    rev = table(folder, "revenue_daily")
    rev = rev[rev["dt"].map(valid) & (rev["amount"] > 0)]
    exact = rev.groupby("dt")["user_id"].nunique().to_dict()
    got = {r["dt"]: r["earners_est"] for r in jobs.approx_daily_distinct_earners(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
    acc = table(folder, "account_daily")
    acc = acc[acc["dt"].map(valid) & (acc["user_active_state"] == "yes")]
    monthly = acc.groupby(acc["dt"].str[:6])["user_id"].nunique().to_dict()
    est = {r["month"]: r["active_est"] for r in jobs.approx_monthly_active_accounts(spark, folder).collect()}
    assert set(est) == set(monthly)
    assert all(abs(est[m] - n) <= 0.05 * n for m, n in monthly.items())


def test_approx_quantiles_within_bounds(spark):
    folder = data_dir("sf0.01")
    rev = table(folder, "revenue_daily")
    rev = rev[rev["dt"].map(valid)].copy()
    rev["amount"] = rev["amount"].map(lambda a: None if a is None or pd.isna(a) else float(a))
    sums = rev.groupby(["dt", rev["level"].fillna(-1), "user_id"])["amount"].agg(
        lambda s: None if s.isna().all() else s.sum()).dropna()
    got = {(r["dt"], -1 if r["level"] is None else r["level"]): r
           for r in jobs.approx_revenue_quantiles_by_level(spark, folder).collect()}
    groups = sums.groupby(level=[0, 1])
    assert len(got) == groups.ngroups
    for key, values in groups:
        ordered = sorted(values)
        n = len(ordered)
        row = got[(key[0], int(key[1]))]
        assert row["accounts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert ordered[lo - 1] - 1e-9 <= row[col] <= ordered[hi - 1] + 1e-9


def test_sampled_revenue_estimate_within_bounds(spark):
    folder = data_dir("sf0.1")
    rev = table(folder, "revenue_daily")
    rev = rev[rev["dt"].map(valid)].drop_duplicates("record_id")
    amounts = rev["amount"].map(lambda a: 0.0 if a is None or pd.isna(a) else float(a))
    by_month = pd.DataFrame({"m": rev["dt"].str[:6], "a": amounts}).groupby("m")["a"]
    rate = 0.01
    for r in jobs.sampled_revenue_estimate(spark, folder).collect():
        exact = by_month.sum()[r["month"]]
        true_se = math.sqrt((1 - rate) / rate * (by_month.apply(lambda s: (s * s).sum())[r["month"]]))
        assert abs(r["amount_est"] - exact) <= 4 * r["std_error"]
        assert math.isclose(r["std_error"], true_se, rel_tol=1e-9)


def test_heavy_hitters_cover_every_one_percent_account(spark):
    folder = data_dir("sf0.01")
    rev = table(folder, "revenue_daily")
    rev = rev[rev["dt"].map(valid)]
    per = rev.groupby(["dt", "user_id"])["pv"].sum()
    share = per / per.groupby(level=0).transform("sum")
    got = {(r["dt"], r["user_id"]): r["pv_share"] for r in jobs.approx_heavy_hitter_accounts(spark, folder).collect()}
    for key, s in share.items():
        if s >= 0.01:
            assert abs(got[key] - s) <= 0.001
    assert all(share[k] >= 0.009 for k in got)
