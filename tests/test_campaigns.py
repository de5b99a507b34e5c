"""Campaign names over time and unmatched spend, against plain versions."""

import random
from collections import defaultdict
from datetime import date, timedelta

from adlens.operators.campaigns import match_failures, name_history

DAY = date(2024, 1, 1)


def plain_history(rows):
    days = defaultdict(lambda: defaultdict(set))
    for *campaign, day, name in rows:
        if name is not None:
            days[tuple(campaign)][day].add(name)
    found = set()
    for campaign, named in days.items():
        periods = []
        for day in sorted(named):
            if not periods or periods[-1][1] not in named[day]:
                periods.append((day, max(named[day])))
        ends = [start - timedelta(1) for start, _ in periods[1:]] + [None]
        found |= {(*campaign, name, start, end) for (start, name), end in zip(periods, ends)}
    return found


def test_name_history_matches_a_plain_walk(spark):
    rng = random.Random(4)  # invented names; some days have several or none
    rows = [
        (rng.choice("xy"), rng.choice(["a", None]), rng.choice(["1", "2", None]), DAY + timedelta(rng.randrange(40)), rng.choice(["A", "a", "B ", "B", None]))
        for _ in range(500)
    ]
    ads = spark.createDataFrame(rows + rows[:50], "system_name string, account_id string, campaign_id string, date_day date, campaign_name string")
    got = [tuple(r) for r in name_history(ads).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_history(rows)
    assert name_history(ads.limit(0)).count() == 0


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def plain_failures(ads, traffic):
    spend = defaultdict(list)
    for *keys, cost in ads:
        spend[tuple(keys)].append(cost)
    whole = lambda keys: None not in keys
    seen = {tuple(t[:4]) for t in traffic}
    free = [t for t in traffic if not (whole(t[:4]) and tuple(t[:4]) in spend)]
    found = set()
    for keys, costs in spend.items():
        if whole(keys) and keys in seen:
            continue
        day, market, campaign, channel = keys
        same = lambda a, b: a is not None and a == b
        near = [t for t in free if same(day, t[0]) and same(campaign, t[2])]
        here = [t for t in near if same(market, t[1])]
        case = [t for t in here if channel and t[3] and channel.lower() == t[3].lower()]
        reason, lost = next(((n, f) for n, f in (("letter_case", case), ("channel", here), ("market", near)) if f), (None, []))
        reason = reason or ("day" if any(same(campaign, t[2]) for t in traffic) else "never_seen")
        found.add((*keys, total(costs), reason, total(t[4] for t in lost), total(t[5] for t in lost)))
    return found


def test_match_failures_match_a_plain_search(spark):
    rng = random.Random(5)  # invented spend and traffic
    keys = lambda campaigns: (DAY + timedelta(rng.randrange(4)), rng.choice(["cz", "sk", None]), rng.choice(campaigns), rng.choice(["g / cpc", "g / CPC", "f / cpc", None]))
    ads = [(*keys(["1", "2", "3", "4", "5", None]), rng.choice([1, 2, None])) for _ in range(120)]
    traffic = [(*keys(["1", "2", "3", None]), rng.choice([5, 7, None]), rng.choice([10, None])) for _ in range(25)]
    traffic.append((DAY + timedelta(9), "cz", "4", "g / cpc", 1, 1))
    columns = "date_day date, key_name string, campaign_id string, source_medium string"
    money = lambda rows, more: spark.createDataFrame(rows, f"{columns}, {more}")
    got = match_failures(money(ads, "cost_final int"), money(traffic, "sessions bigint, revenue_final int")).collect()
    plain = lambda r: tuple(int(v) if type(v).__name__ == "Decimal" else v for v in r)
    expected = plain_failures(ads, traffic)
    assert len(got) == len(expected) and {plain(r) for r in got} == expected
    assert {r.reason for r in got} == {"letter_case", "channel", "market", "day", "never_seen"}
