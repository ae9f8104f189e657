"""Film identities against a plain union of linked records."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from screentick.plans.identities import film_identities


def test_linked_records_are_one_film(spark):
    rnd = random.Random(4)
    titles = ["The  River", "the river ", "Stone", "", " \t", None, "Été", "été"]
    days = [None, *[dt.date(2020, 1, d) for d in (1, 2, 3)]]
    posters = [None, "", "  ", *[f"http://p/{i}" for i in range(60)]]
    rows = [(i, rnd.choice(titles + [f"film {i}"] * 20), rnd.choice(days), rnd.choice(posters)) for i in range(1, 150)]
    # Made-up chain: each record shares its poster with one neighbour and its title with the other.
    rows += [(200 + i, f"chain {i // 2}", dt.date(2021, 1, 1), f"http://chain/{(i + 1) // 2}") for i in range(30)]

    film = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            title = " ".join((a[1] or "").split()).lower()
            same_title = title and title == " ".join((b[1] or "").split()).lower() and a[2] and a[2] == b[2]
            if (same_title or (a[3] or "").strip() and a[3] == b[3]) and film[a[0]] != film[b[0]]:
                low, high = sorted((film[a[0]], film[b[0]]))
                film = {k: low if v == high else v for k, v in film.items()}
    sizes = Counter(film.values())
    got = film_identities(spark.createDataFrame(rows, "Movie_ID bigint, Title string, Release_Date date, Poster_Url string"))
    assert sorted(map(tuple, got.collect())) == sorted((i, f, sizes[f]) for i, f in film.items())
    assert sizes[200] == 30
    assert film_identities(got.where("false").selectExpr("Movie_ID", "'' Title", "null Release_Date", "'' Poster_Url")).isEmpty()
