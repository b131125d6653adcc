"""Small test tables covering edge cases. All data is synthetic, including the malformed lines."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from ratewright.functions.features import CATEGORICAL, NUMERIC, RISK_FLAGS
from tests.helpers import make_line_rows

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 1, tzinfo=UTC)
POLICY_HEADER = "IDpol,ClaimNb,Exposure,VehPower,VehAge,DrivAge,BonusMalus,VehBrand,VehGas,Area,Density,Region"
CLAIM_HEADER = "IDpol,ClaimAmount"
LEVELS = {
    "veh_brand": ["K1", "K10", "K2", "L'É"],
    "veh_gas": ["DIESEL", "REGULAR"],
    "area": ["A", "B", "C"],
    "region": ["Z01", "Z02", "z01"],
}
RISK = {
    "veh_power": 7,
    "veh_age": 3,
    "veh_brand": "K1",
    "veh_gas": "Regular",
    "driv_age": 35,
    "bonus_malus": 90,
    "area": "C",
    "density": 500.0,
    "region": "Z01",
    "exposure": 1.0,
}
_THRESHOLDS = {
    "veh_power": (5, 8.5, 11),
    "veh_age": (0, 3, 10),
    "driv_age": (24.5, 35, 70),
    "bonus_malus": (50, 90, 149.5),
    "age_x_bonus": (2000, 3150, 6000),
    "log_density": (0, 4.2, 6.5),
    **{name: (-1, -0.5, 0, 1.5) for name in CATEGORICAL},
    **{name: (0.5,) for name in RISK_FLAGS if name != "is_senior_driver"},
}


def make_policy(idpol: int, **overrides) -> dict:
    defaults = {
        "claimnb": 0,
        "exposure": 0.5,
        "vehpower": 6,
        "vehage": 3,
        "drivage": 40,
        "bonusmalus": 60,
    }
    factor_defaults = {
        "vehbrand": "K1",
        "vehgas": "Diesel",
        "area": "B",
        "density": 300.0,
        "region": "Z01",
    }
    return {"idpol": idpol} | defaults | factor_defaults | overrides


def make_claim(idpol: int | None, amount: float | None) -> dict:
    return {"idpol": idpol, "claimamount": amount}


def make_request(request_id: int, **overrides) -> dict:
    return (
        {"request_id": request_id, "batch_id": None, "received_at": START}
        | RISK
        | overrides
    )


def make_call(call_id: int, endpoint: str, body: str | None) -> dict:
    return {
        "call_id": call_id,
        "received_at": START,
        "endpoint": endpoint,
        "body": body,
    }


def make_policy_line(idpol, claimnb=0, exposure=0.5, region="Z01") -> str:
    return f"{idpol},{claimnb},{exposure},6,3,40,60,K1,Diesel,B,300,{region}"


def make_random_risk(rng: random.Random) -> dict:
    return {name: rng.choice(levels) for name, levels in LEVELS.items()} | {
        "veh_power": rng.randint(4, 15),
        "veh_age": rng.randint(0, 20),
        "driv_age": rng.randint(18, 85),
        "bonus_malus": rng.choice([50, 50, 64, 90, 100, 101, 125, 230]),
        "density": float(rng.randint(1, 3000)),
        "exposure": rng.choice([0.25, 0.5, 0.8, 1.0, 1.0]),
    }


def make_portfolio(n_policies: int, seed: int = 1) -> dict[str, list[dict]]:
    """Generate valid policies whose claims depend on bonus-malus, driver age, vehicle power and area."""
    rng = random.Random(seed)
    policies = []
    claims = []
    for idpol in range(24_400, 24_400 + n_policies):
        risk = make_random_risk(rng)
        frequency = 0.004 * risk["bonus_malus"] * (2 if risk["driv_age"] < 30 else 1)
        severity = 100 * risk["veh_power"] * (2 if risk["area"] == "C" else 1)
        n_claims = sum(
            rng.random() < frequency * risk["exposure"] / 6 for _ in range(6)
        )
        policies.append(
            make_policy(
                idpol,
                claimnb=n_claims,
                **{name.replace("_", ""): risk[name] for name in risk},
            )
        )
        claims += [
            make_claim(idpol, round(rng.gammavariate(3, severity / 3), 2))
            for _ in range(n_claims)
        ]
    return {"policies": policies, "claims": claims}


def make_random_models(seed: int = 2) -> dict[str, list[dict]]:
    """Generate random models, including single-leaf trees and trees that split on the same feature repeatedly."""
    rng = random.Random(seed)
    terms = []
    levels = []
    trees = []
    for model, intercept in (("frequency", -2.0), ("severity", 7.0)):
        slopes = {
            name: rng.uniform(-0.4, 0.4) / max(_THRESHOLDS.get(name, (1,)))
            for name in NUMERIC
        }
        for feature, value in ({"intercept": intercept} | slopes).items():
            terms.append(
                {
                    "model": model,
                    "feature": feature,
                    "category": "",
                    "coefficient": value,
                }
            )
        for feature, categories in LEVELS.items():
            for code, category in enumerate(
                categories if model == "frequency" else categories[:0:-1]
            ):
                level = {"model": model, "feature": feature, "category": category}
                levels.append(level | {"code": code})
                terms += (
                    [level | {"coefficient": rng.uniform(-0.5, 0.5)}] if code else []
                )
        ensemble = [
            [{"leaf_value": intercept, "cover": 1000}],
            *(_make_random_tree(rng) for _ in range(39)),
        ]
        trees += [
            {"model": model, "tree_no": tree_no, "nodes": nodes}
            for tree_no, nodes in enumerate(ensemble, 1)
        ]
    rng.shuffle(trees)
    return {"saved_terms": terms, "saved_levels": levels, "saved_trees": trees}


def make_simple_models() -> dict[str, list[dict]]:
    """Build models whose predictions can be verified by hand.

    The linear models predict 1 claim a year (2 in area F) and a severity of 400. For vehicle powers up to 4, 5, 6
    and above, the trees predict 0.5, 0.5, 2 and 2 claims, and severities just above 50, 100, 200 and 800.
    """

    def make_step_tree(*values: float) -> list[dict]:
        nodes = []
        for i, value in enumerate(values):
            children = {
                "left_child": len(nodes) + 1,
                "right_child": len(nodes) + 2,
                "cover": len(values) - i,
            }
            nodes += [{"feature": "veh_power", "threshold": 4 + i} | children] * (
                i + 1 < len(values)
            )
            nodes.append({"leaf_value": math.log(value) + 1e-13, "cover": 1})
        return nodes

    terms = [
        ("frequency", "intercept", "", 1),
        ("frequency", "area", "F", 2),
        ("severity", "intercept", "", 400),
    ]
    trees = {
        "frequency": [make_step_tree(1), make_step_tree(0.5, 0.5, 2, 2)],
        "severity": [make_step_tree(50, 100, 200, 800)],
    }
    return {
        "saved_terms": [
            {
                "model": model,
                "feature": feature,
                "category": category,
                "coefficient": math.log(factor),
            }
            for model, feature, category, factor in terms
        ],
        "saved_levels": [],
        "saved_trees": [
            {"model": model, "tree_no": tree_no, "nodes": nodes}
            for model, ensemble in trees.items()
            for tree_no, nodes in enumerate(ensemble, 1)
        ],
    }


def tables() -> dict[str, list[dict]]:
    portfolio = make_portfolio(900)
    return make_random_models() | {
        "policies": portfolio["policies"] + _make_edge_case_policies(),
        "claims": portfolio["claims"] + _make_edge_case_claims(),
        "policy_lines": _make_policy_lines(),
        "claim_lines": _make_claim_lines(),
        "quote_requests": _make_requests(),
        "quote_calls": [
            make_call(1, "/quote", json.dumps(RISK)),
            make_call(2, "/quote/batch", json.dumps({"policies": [RISK]})),
        ],
    }


def _make_random_tree(rng: random.Random) -> list[dict]:
    nodes = []

    def grow(depth: int, cover: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-0.1, 0.1), "cover": cover})
        if depth < 4 and cover > 1 and rng.random() < 0.85:
            feature = rng.choice(list(_THRESHOLDS))
            n_left = rng.randint(1, cover - 1)
            children = {
                "right_child": grow(depth + 1, cover - n_left),
                "left_child": grow(depth + 1, n_left),
            }
            nodes[node_index] = {
                "feature": feature,
                "threshold": rng.choice(_THRESHOLDS[feature]),
                "cover": cover,
            }
            nodes[node_index] |= children
        return node_index

    grow(0, 1000)
    return nodes


def _make_edge_case_policies() -> list[dict]:
    edge_values = {
        "exposure": [None, 0.0, -0.1, NAN, INF, -INF, 0.0005, 0.001, 1.0, 1.9],
        "claimnb": [None, -1, 3],
        "vehpower": [None, 8, 9],
        "vehage": [None, 10, 11, -1],
        "drivage": [None, 24, 25, 70, 71, 104],
        "bonusmalus": [None, 100, 101, 150, 151, 350],
        "density": [None, NAN, INF, -1.0, 0.5, 1.0],
        "vehbrand": [
            None,
            " k1  ",
            "K1\t",
            "   ",
            "é",
            "x" * 600,
            "a'b\\c${d}",
            "\U0001f697",
            "\uff5e",
        ],
        "vehgas": [None, " diesel "],
        "area": [None, " a"],
        "region": [None, " z01 ", ""],
    }
    overrides = [
        {name: value} for name, values in edge_values.items() for value in values
    ]
    edge_cases = [
        make_policy(90_000 + i, **override) for i, override in enumerate(overrides * 3)
    ]
    identical_risks = [make_policy(5_000_000_000 + i) for i in range(200)]
    unreliable = [
        make_policy(-4, claimnb=None),
        make_policy(7, claimnb=-1),
        make_policy(8, exposure=0.0),
        make_policy(9, claimnb=2),
    ]
    return edge_cases + identical_risks + unreliable


def _make_edge_case_claims() -> list[dict]:
    amounts = [None, 0.0, -5.0, NAN, INF, -INF, 0.01, 1204.0, 1204.0]
    edge_cases = [
        make_claim(idpol, amount)
        for idpol in (None, 7, 8, 24_500, 24_501, 90_000, 777_777)
        for amount in amounts
    ]
    hot_key_claims = [
        make_claim(25_000, 1204.0 if i % 2 else 10.0 * i) for i in range(250)
    ]
    return [
        *edge_cases,
        *hot_key_claims,
        make_claim(24_450, 1e6),
        *(make_claim(idpol, 700.0) for idpol in range(90_006, 90_150, 5)),
    ]


def _make_policy_lines() -> list[dict]:
    columns = POLICY_HEADER.split(",")
    raw_numbers = ["", "NA", '"NA"', " 7 ", "7.0", "7.5", "5e+07", "5.00001e+07", "+3"]
    raw_numbers += ["1e19", "0x10", "NaN", "1d", " ", "."]
    return [
        *make_line_rows(
            "a.csv",
            POLICY_HEADER,
            *(
                make_policy_line(idpol, 2)
                for idpol in (24_500, 24_501, 24_501, 60_000, 9_007_199_254_740_993)
            ),
            *(make_policy_line(idpol) for idpol in raw_numbers),
            *(
                make_policy_line(61_000, exposure=value)
                for value in [*raw_numbers, "-.5", "1e999", "inf", '"0,75"', "\t1"]
            ),
            *(
                make_policy_line(62_000, region=region)
                for region in ('"Z,1"', '"say ""Z"""', " Z ", '""', 'Z"1', '"Z1')
            ),
            "",
            "\r",
            " ",
            POLICY_HEADER,
            make_policy_line(63_000) + ",checked",
            "63001,1",
            "63002,0,0.5,3000000000,3,40,60,K1,Diesel,B,300,Z01",
            ",,,,,,,,,,,",
        ),
        *make_line_rows(
            "B.csv",
            "\ufeff" + ",".join(f'"{name}"' for name in reversed(columns)) + "\r",
            '"Z02",12.5,"a"," Regular ","k2",100,30,1,5,1,1,60000\r',
            '"Z02",12.5,"a"," Regular ","k2",100,30,1,5,1,1,9\r',
        ),
        *make_line_rows(
            "c.csv",
            ",".join(f"  {name.upper()} " for name in [*columns, "note"]),
            make_policy_line(24_501, 1) + ",late",
        ),
        *make_line_rows(
            "d.csv", POLICY_HEADER.replace("Region", "Zone"), make_policy_line(64_000)
        ),
        *make_line_rows("e.csv", "", POLICY_HEADER, make_policy_line(65_000)),
        *make_line_rows("f.csv", POLICY_HEADER, make_policy_line(66_000))[1:],
        *make_line_rows("g.csv", POLICY_HEADER),
    ]


def _make_claim_lines() -> list[dict]:
    edge_cases = [
        "24500,10",
        "24500,10",
        "24501,2e5",
        ",30",
        "60000,",
        "60000,-1",
        "9,0",
    ]
    edge_cases += ["1.5,3", "7,12 EUR", "7", "7,1,2", ""]
    return [
        *make_line_rows(
            "a.csv",
            CLAIM_HEADER,
            *edge_cases,
            CLAIM_HEADER,
            "60000, 250.5 ",
            "888888,9e5",
        ),
        *make_line_rows(
            "b.csv",
            '\ufeff"ClaimAmount","IDpol"\r',
            '99.5,"61000"\r',
            "NA,NA\r",
            "80000,2.46e4\r",
        ),
        *make_line_rows("c.csv", "IDpol", "24500"),
    ]


def _make_requests() -> list[dict]:
    edge_values = {
        "veh_power": [None, 3, 4, 15, 16],
        "veh_age": [None, -1, 0, 100, 101],
        "driv_age": [None, 17, 18, 100, 101, 2**31 - 1],
        "bonus_malus": [None, 49, 50, 350, 351],
        "density": [None, 0.99, 1.0, NAN, INF],
        "exposure": [None, 0.0, 0.0009, 0.001, 1.0001, NAN, -INF],
        "veh_brand": [
            None,
            "",
            " \t",
            "\xa0k10\r\n",
            "\u3000k2 ",
            "\u200bK1",
            "new",
            "l'é",
        ],
        "veh_gas": [None, "diesel\n"],
        "area": [None, "\tb"],
        "region": [None, " z01 ", "Z99"],
    }
    rng = random.Random(3)
    overrides = [
        {name: value} for name, values in edge_values.items() for value in values
    ]
    overrides += [dict.fromkeys(RISK), *(make_random_risk(rng) for _ in range(200))]
    requests = [
        make_request(
            request_id,
            batch_id=rng.choice([None, 1, 1, request_id // 2]),
            received_at=START + timedelta(minutes=rng.randint(-1500, 1500)),
            **override,
        )
        for request_id, override in enumerate(overrides)
    ]
    requests += (
        rng.sample(requests, 60)
        + [requests[-1] | {"request_id": 999, "batch_id": 1}] * 150
    )
    rng.shuffle(requests)
    return requests
