"""Folios, free rooms, guest counts, customers and items sold together, on small rows and against plain recounts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import duckdb

from hospiq.operators.availability import free_rooms, rooms_free_for
from hospiq.operators.baskets import items_sold_together
from hospiq.operators.customers import customer_directory
from hospiq.operators.folios import assign_room_charges, stay_folios
from hospiq.plans import hotel

D = dt.date
STAY = ("id long, guest_id long, room_id long, checkin_date date, checkout_date date, status string, "
        "total_amount decimal(12,2)")


def _stay(id, guest, start, end, status="checked_out", room=1, amount=100):
    return id, guest, room, start, end, status, Decimal(amount)


def test_every_room_charge_is_on_one_folio_or_set_aside(spark):
    stays = spark.createDataFrame([
        _stay(1, 7, D(2024, 1, 1), D(2024, 1, 10)), _stay(2, 7, D(2024, 1, 5), D(2024, 1, 6)),
        _stay(3, 7, D(2024, 1, 5), D(2024, 1, 5)), _stay(4, 7, D(2024, 1, 6), D(2024, 1, 8), "cancelled"),
        _stay(5, None, D(2024, 1, 1), D(2024, 1, 10))], STAY)
    noon = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    bills = spark.createDataFrame([
        (1, 7, noon(5), "room_charge", Decimal(10)), (2, 7, noon(6), " Room_Charge ", Decimal(20)),
        (3, 7, noon(7), "room_charge", Decimal(30)), (4, 7, noon(11), "room_charge", Decimal(40)),
        (5, None, noon(5), "room_charge", Decimal(50)), (6, 7, noon(5), "cash", Decimal(60)), (7, 9, noon(5), None, Decimal(70))],
        "id long, guest_id long, sale_datetime timestamp, payment_method string, total_amount decimal(10,2)")
    charges = assign_room_charges(bills, stays)
    assert {r.id: (r.stay_id, r.reason) for r in charges.collect()} == {
        1: (2, None), 2: (2, None), 3: (1, None), 4: (None, "outside_stays"), 5: (None, "no_guest")}
    folios = {r.id: (r.charges, int(r.charged_amount), int(r.folio_total)) for r in stay_folios(stays, charges).collect()}
    assert folios == {1: (1, 30, 130), 2: (2, 30, 130), 3: (0, 0, 100), 5: (0, 0, 100)}


def test_free_rooms_equal_a_night_by_night_check(spark):
    rng = random.Random(5)
    start, end = D(2024, 1, 1), D(2024, 2, 9)
    nights = [start + dt.timedelta(n) for n in range(40)]
    rows = []
    for n in range(60):
        first = start + dt.timedelta(rng.randrange(-5, 45))
        rows.append(_stay(n, 1, first, first + dt.timedelta(rng.randrange(0, 9)), rng.choice(["confirmed", "no_show", None]),
                          room=rng.choice([1, 1, 2, 3, None])))
    rows.append(_stay(99, 1, D(2023, 12, 1), D(2024, 3, 1), room=5))
    rooms = spark.createDataFrame([(n, "H1", None) for n in range(1, 6)], "id long, hotel_code string, room_type_id long")
    free = free_rooms(spark.createDataFrame(rows, STAY), rooms, start, end).cache()
    got = sorted((r.room_id, r.free_from, r.free_until, r.nights) for r in free.collect())
    want = []
    for room in range(1, 6):
        open_since = None
        for night in [*nights, None]:
            taken = night is None or any(r[2] == room and r[5] == "confirmed" and r[3] <= night < r[4] for r in rows) or room == 5
            if not taken and open_since is None:
                open_since = night
            if taken and open_since is not None:
                until = night or end + dt.timedelta(1)
                want.append((room, open_since, until, (until - open_since).days))
                open_since = None
    assert got == want and (4, start, end + dt.timedelta(1), 40) in got
    asked = D(2024, 1, 10), D(2024, 1, 12)
    assert {r.room_id for r in rooms_free_for(free, *asked).collect()} == {r[0] for r in want if r[1] <= asked[0] and asked[1] <= r[2]}


def test_pairs_of_items_equal_a_plain_count(spark):
    rng = random.Random(6)
    lines = [(rng.choice([*range(300), None]), rng.choice([1, 1, 1, *range(1, 12), None]), rng.choice([1, 1, 2, -1])) for _ in range(3000)]
    bills: dict[int, set] = {}
    for bill, item, quantity in lines:
        if bill is not None and item is not None and quantity > 0:
            bills.setdefault(bill, set()).add(item)
    pairs = Counter(pair for items in bills.values() for pair in combinations(sorted(items), 2))
    alone = Counter(item for items in bills.values() for item in items)
    menu = spark.createDataFrame([(n, f"dish {n}") for n in range(1, 11)], "id long, name string")
    got = items_sold_together(spark.createDataFrame(lines, "ticket_id long, menu_item_id long, quantity int"), menu).collect()
    assert {(r.item_id, r.other_item_id): (r.bills_together, round(r.lift, 9)) for r in got} == {
        (a, b): (n, round(n * len(bills) / (alone[a] * alone[b]), 9)) for (a, b), n in pairs.items()}
    assert {r.other_item_name for r in got if r.other_item_id == 11} == {None}


def test_customers_match_by_email_and_never_without_one(spark):
    people = "id long, email string"
    guests = spark.createDataFrame([(1, "Ana@x.org "), (2, "ana@X.org"), (3, None), (4, " "), (5, "")], people)
    leads = spark.createDataFrame([(1, "ana@x.org", "converted"), (3, None, "converted"), (4, "", "new"), (5, "bo@x.org", None)],
                                  f"{people}, status string")
    stays = spark.createDataFrame([_stay(1, 1, D(2024, 1, 1), D(2024, 1, 2)), _stay(2, 2, D(2024, 1, 1), D(2024, 1, 2)),
                                   _stay(3, 3, D(2024, 1, 1), D(2024, 1, 2), "cancelled")], STAY)
    bills = spark.createDataFrame([(1, 2, Decimal(5)), (2, None, Decimal(9))], "id long, guest_id long, total_amount decimal(10,2)")
    got = customer_directory(guests, leads, stays, bills).collect()
    assert len(got) == 7 and sum(r.guest_records for r in got) == 5 and sum(r.lead_records for r in got) == 4
    ana = next(r for r in got if r.email == "ana@x.org")
    assert tuple(ana) == (1, 1, "ana@x.org", 2, 1, 2, Decimal(200), Decimal(5), 1, True)
    assert not any(r.guest_and_buyer for r in got if r is not ana)


def test_guest_counts_stay_close_to_exact_ones(spark, sf001):
    got = hotel.unique_guests(spark, sf001).collect()
    con = duckdb.connect()
    for table in ("reservations", "rooms", "guests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    exact = {tuple(r[:5]): r[5:] for r in con.execute("""
        WITH stays AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS n FROM reservations)
                       WHERE n = 1 AND status NOT IN ('cancelled', 'no_show') AND guest_id IS NOT NULL),
        days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
        nights AS (SELECT day, guest_id, coalesce(r.hotel_code, 'unknown') AS hotel, lower(trim(channel)) AS channel,
                          coalesce(upper(trim(g.country_code)), 'unknown') AS country
                   FROM stays s JOIN days ON s.checkin_date <= day AND day < s.checkout_date
                   LEFT JOIN rooms r ON r.id = s.room_id LEFT JOIN guests g ON g.id = s.guest_id),
        periods AS (SELECT *, date_trunc('month', day)::DATE AS first, last_day(day) AS last FROM nights
                    UNION ALL SELECT *, date_trunc('year', day)::DATE, make_date(year(day), 12, 31) FROM nights)
        SELECT first, last, hotel, channel, country, count(*), count(DISTINCT guest_id) FROM periods
        GROUP BY first, last, CUBE (hotel, channel, country)""").fetchall()}
    assert {tuple(r[:5]) for r in got} == set(exact) and len(got) == len(exact)
    for r in got:
        nights, guests = exact[tuple(r[:5])]
        assert r.guest_nights == nights and abs(r.guests - guests) <= 0.05 * guests
