"""Slot-level products against straightforward Python over small built tables.

The tables include repeated deliveries with later corrections, runs crossing
midnight and spanning several days, negative night-time solar, and gaps at both
ends of a day.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from sunledger.plans import products

from .conftest import write_tables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def slot_time(slot: int) -> str:
    return f"{slot * 5 // 60:02d}:{slot * 5 % 60:02d}:00"


def make_rows(seed: int = 3):
    """Two meters over three days with gaps, repeats, corrections and surplus runs.

    The readings are made up for the test.
    """
    rng = random.Random(seed)
    rows = []
    arrival = 0
    for meter in (11, 12):
        for day in (dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 1)):
            for slot in range(288):
                if rng.random() < 0.25 and not (meter == 12 and day.day == 31):
                    continue
                demand = rng.randint(0, 400)
                solar = rng.choice([-1, 0, rng.randint(0, 500)])
                if meter == 12 and (day.day == 31 or (day.day == 30 and slot > 280) or (day.day == 1 and slot < 5)):
                    solar = demand + 10
                text = day.strftime("%Y/%m/%d") if slot % 2 else f"{day.year}/{day.month}/{day.day}"
                arrival += 1
                rows.append((meter, "AR01", text, slot_time(slot), demand, solar, 0, T0 + dt.timedelta(seconds=arrival)))
                if rng.random() < 0.05:
                    arrival += 1
                    rows.append((meter, "AR01", text, slot_time(slot), demand + 7, solar, 0, T0 + dt.timedelta(seconds=arrival)))
    rows.append((11, "AR01", "2024/03/30", None, 5, 5, 5, T0))
    return rows


def latest(rows):
    """(meter, day, slot) -> (demand, solar) of the latest arrival."""
    best = {}
    for m, _a, d, t, dem, sol, r, ing in rows:
        if None in (d, t, dem, sol, r):
            continue
        y, mo, da = map(int, d.split("/"))
        slot = (int(t[:2]) * 60 + int(t[3:5])) // 5
        key = (m, dt.date(y, mo, da), slot)
        cand = (ing, dem, sol, r)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, (dem, sol))
    return {k: v[1] for k, v in best.items()}


def round_half_away(x: Fraction) -> int:
    n = int(abs(x) + Fraction(1, 2))
    return n if x >= 0 else -n


@pytest.fixture(scope="module")
def built(tmp_path_factory):
    rows = make_rows()
    folder = write_tables(str(tmp_path_factory.mktemp("slots")), rows)
    return folder, rows


def test_gap_filled_readings(spark, built):
    folder, rows = built
    obs = latest(rows)
    days = defaultdict(dict)
    for (m, d, s), v in obs.items():
        days[(m, d)][s] = v
    expected = set()
    for (m, d), slots in days.items():
        known = sorted(slots)
        for t in range(288):
            if t in slots:
                dem, sol = slots[t]
                filled = False
            else:
                before = [s for s in known if s < t]
                after = [s for s in known if s > t]
                filled = True
                if not before:
                    dem, sol = slots[after[0]]
                elif not after:
                    dem, sol = slots[before[-1]]
                else:
                    a, b = before[-1], after[0]
                    dem = round_half_away(slots[a][0] + Fraction(slots[b][0] - slots[a][0]) * (t - a) / (b - a))
                    sol = round_half_away(slots[a][1] + Fraction(slots[b][1] - slots[a][1]) * (t - a) / (b - a))
            expected.add((m, d, slot_time(t), dem, sol, filled))
    got = {tuple(r) for r in products.gap_filled_readings(spark, folder).collect()}
    assert got == expected


def test_missing_slots_and_outages(spark, built):
    folder, rows = built
    present = defaultdict(set)
    for (m, d, s) in latest(rows):
        present[(m, d)].add(s)
    missing = {(m, d, slot_time(t)) for (m, d), ss in present.items() for t in range(288) if t not in ss}
    assert {tuple(r) for r in products.missing_slots(spark, folder).collect()} == missing
    runs = set()
    for (m, d), ss in present.items():
        t = 0
        while t < 288:
            if t in ss:
                t += 1
                continue
            start = t
            while t < 288 and t not in ss:
                t += 1
            runs.add((m, d, slot_time(start), slot_time(t - 1), t - start))
    assert {tuple(r) for r in products.outage_intervals(spark, folder).collect()} == runs


def test_ramp_rates_cross_midnight(spark, built):
    folder, rows = built
    obs = latest(rows)
    steps = defaultdict(list)
    for (m, d, s), (dem, sol) in obs.items():
        prev = (m, d, s - 1) if s > 0 else (m, d - dt.timedelta(days=1), 287)
        if prev in obs:
            pd_, ps_ = obs[prev]
            steps[(m, d)].append((dem - pd_, sol - ps_))
    expected = {
        (m, d, max(x for x, _ in v), min(x for x, _ in v), max(y for _, y in v), min(y for _, y in v), len(v))
        for (m, d), v in steps.items()
    }
    assert {tuple(r) for r in products.ramp_rates_daily(spark, folder).collect()} == expected


def test_solar_surplus_runs_span_days(spark, built):
    folder, rows = built
    obs = latest(rows)
    surplus = {}
    for (m, d, s), (dem, sol) in obs.items():
        if sol > dem:
            t = dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=5 * s)
            surplus[(m, t)] = sol - dem
    runs = set()
    for (m, t), _ in surplus.items():
        if (m, t - dt.timedelta(minutes=5)) in surplus:
            continue
        end, total, n = t, 0, 0
        while (m, end) in surplus:
            total += surplus[(m, end)]
            n += 1
            end += dt.timedelta(minutes=5)
        runs.add((m, t, end, n, round(total * 5 / 60, 9)))
    got = {(r.meter_id, r.start_at, r.end_at, r.slots, round(r.surplus_energy_mwh, 9)) for r in products.solar_surplus_intervals(spark, folder).collect()}
    assert got == runs
    assert any(end - start > dt.timedelta(days=1) for _, start, end, _, _ in runs)


def test_daily_completeness_counts_repeats(spark, built):
    folder, rows = built
    count = defaultdict(int)
    slots = defaultdict(set)
    for m, _a, d, t, dem, sol, r, _i in rows:
        if None in (d, t, dem, sol, r):
            continue
        y, mo, da = map(int, d.split("/"))
        count[(m, dt.date(y, mo, da))] += 1
        slots[(m, dt.date(y, mo, da))].add(t)
    expected = {
        (m, d, count[(m, d)], len(slots[(m, d)]), count[(m, d)] - len(slots[(m, d)]), 288 - len(slots[(m, d)]))
        for (m, d) in count
    }
    got = {tuple(r)[:6] for r in products.daily_completeness(spark, folder).collect()}
    assert got == expected
