"""Generators for small synthetic marketplace datasets."""

import random

from tests.builders import at, detail, listing, no_sellers, prices

_PRICES = [
    100,
    100,
    100,
    100,
    "100",
    99.995,
    101.5,
    80,
    0.01,
    999999999999.99,
    0,
    -5,
    "soon",
    1e13,
    None,
]
_NAMES = [
    "Phone_One 8gb , iphone IPHONE",
    "phone one 8 GB, iPhone",
    "ñgb 5gé 2 tb\t\t5g ",
    "",
    None,
    "x" * 32 + " 🙂 long",
]
_USUAL_SHIPPING = {"free_shipping": True, "logistic_type": "fulfillment"}
_SHIPPING = [_USUAL_SHIPPING] * 8 + [
    {"free_shipping": "false"},
    {"free_shipping": "y"},
    "none",
    None,
]


def random_responses(seed: int, products: int = 6, days: int = 24) -> list[dict]:
    """Generate API responses with far more ties, gaps and invalid values than real data."""
    rng = random.Random(seed)
    rows = []
    for product_id in [f"P{number}" for number in range(products)] + [None]:
        for day_number in range(1, days + 1):
            rows += [
                _prices(rng, product_id, day_number)
                for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
            ]
            if product_id != "P0" and rng.random() < 0.3:
                rows.append(_detail(rng, product_id, day_number))
    return rows


def patterned_responses(seed: int) -> list[dict]:
    """Generate API responses with learnable patterns, mixed with some invalid rows.

    Price depends on the product category. Each of four seller profiles has its own terms and price-cut probability.
    """
    rng = random.Random(seed)
    base_prices = {"Cable": 10, "Phone": 500, "Laptop": 2000}
    profiles = [
        (0.4, {"condition": "new", "shipping": _USUAL_SHIPPING}),
        (0.1, {"condition": "new", "official_store_id": 7}),
        (0.02, {"condition": "used"}),
        (0.02, {"condition": None, "original_price": 9999}),
    ]
    rows = [
        detail("nameless", 1, None),
        detail("P999", 1, "PHONE", domain_id=None),
        no_sellers("P1", 9, hour=20),
    ]
    for number in range(45):
        category = rng.choice(list(base_prices))
        rows.append(
            detail(
                f"P{number}",
                1,
                f"{category} {rng.choice(['red', 'blue'])} {number}",
                domain_id=category,
            )
        )
        seller_prices = {
            seller: base_prices[category] * rng.uniform(0.9, 1.1)
            for seller in rng.sample(range(40), 3)
        }
        for day_number in range(1, 31):
            offers = [
                listing(f"I{s}", f"{price:.2f}", s, **profiles[s % 4][1])
                for s, price in seller_prices.items()
            ]
            if rng.random() < 0.9:
                rows.append(
                    prices(
                        f"P{number}", day_number, *offers, None, listing("junk", "soon")
                    )
                )
            for seller in seller_prices:
                is_cut = rng.random() < profiles[seller % 4][0]
                is_rise = rng.random() < 0.15
                seller_prices[seller] *= (
                    rng.uniform(0.97, 1)
                    if is_cut
                    else rng.uniform(1, 1.03) if is_rise else 1
                )
    return rows


def _prices(rng: random.Random, product_id: str | None, day_number: int) -> dict:
    timing = {
        "hour": rng.choice([12, 12, 15]),
        "loaded_at": at(day_number + rng.choice([0, 0, 0, 2, 5]), 16),
    }
    elements = [_element(rng) for _ in range(rng.choice([0, 2, 5, 8]))]
    if rng.random() < 0.1:
        return no_sellers(product_id, day_number, **timing)
    # One listing changes price only weekly, so that some SCD versions span several days.
    stable_listings = (
        [listing("steady", 90 + day_number // 7)] if rng.random() < 0.8 else []
    )
    return prices(product_id, day_number, *elements, *stable_listings, **timing)


def _detail(rng: random.Random, product_id: str | None, day_number: int) -> dict:
    attributes = [
        ("COLOR", rng.choice(["red", None])),
        ("COLOR", "blue"),
        ("brand", "lower case"),
    ]
    return detail(
        product_id,
        day_number,
        rng.choice(_NAMES),
        attributes,
        status=rng.choice([200, 200, 404]),
    )


def _element(rng: random.Random):
    if rng.random() < 0.04:
        return rng.choice([None, 7, "text", [], {}, {' a "quoted" key': "true"}])
    state = rng.choice([*"KLMNOPQRSTU", "", None])
    city = rng.choice([{"name": "Town"}, None])
    return listing(
        rng.choice(["A", "B", "b", "ÁBC12", "", None]),
        rng.choice(_PRICES),
        rng.choice([1, 1, 2, "3", 4, 5, 6, 7, -8, 2**63 - 1, 2**63, "n/a", None]),
        original_price=rng.choice([None] * 8 + [120, "100.00", -2.5, "was"]),
        currency_id=rng.choice(["ARS"] * 6 + ["USD", "ars", None]),
        condition=rng.choice(["new", "new", "used", "New", "", None]),
        official_store_id=rng.choice([None] * 20 + [55]),
        shipping=rng.choice(_SHIPPING),
        seller_address={"state": {"name": state}, "city": city},
        tags=rng.choice([[], ["a", "b"], None, "a"]),
    )
