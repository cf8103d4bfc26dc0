"""Tests that valid webhooks are ingested losslessly and invalid ones rejected, at any depth."""

import json
import random

from estatehub.functions import documents, fields, nesting
from estatehub.reports.entities import crm_contacts
from estatehub.sources import webhooks
from tests.support import frame, values


def nested(depth: int, leaf: str = r'"]}\"[ø😀"') -> str:
    subtree = '{"a":[' * (depth // 2) + leaf + "]}" * (depth // 2)
    return f'{{"deep":[{subtree},{subtree}],"name":"top"}}'


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_folding_preserves_json_validity_and_round_trips(spark, monkeypatch):
    monkeypatch.setattr(nesting, "LAYER_DEPTH", 2)
    rng = random.Random(1)

    def random_value(depth):
        if not depth:
            return rng.choice([1, None, "", '"]', "{\\", "é😀"])
        children = [random_value(rng.randrange(depth)) for _ in "ab"] + [
            random_value(depth - 1)
        ]
        return rng.choice([children, dict(zip("[}k", children))])

    def corrupt(text):
        # Deliberately corrupt the JSON at a random position.
        pos = rng.randrange(len(text))
        return (
            text[:pos] + rng.choice(["", *'[]{}",:\\']) + text[pos + rng.randrange(2) :]
        )

    valid_texts = [
        json.dumps(random_value(n % 8), ensure_ascii=False) for n in range(100)
    ]
    texts = [
        *valid_texts,
        *map(corrupt, valid_texts * 9),
        "",
        "[{[1]: 2}]",
        "[[[1]]]]",
        "][[[[1]]]",
    ]
    df = frame(spark, "n int, x string", *enumerate(texts))
    df = df.selectExpr("n", f"{nesting.folded('x')} AS top")
    is_valid = documents.is_whole(documents.framed("top"))
    result_df = df.selectExpr(
        "n", f"IF({is_valid}, {nesting.unfolded('top')}, NULL) AS x"
    )
    assert values(result_df) == [
        (n, text if is_json(text) else None) for n, text in enumerate(texts)
    ]


def test_deeply_nested_webhooks_are_ingested_and_malformed_ones_quarantined(site):
    valid = {depth: nested(depth) for depth in (996, 998, 1200, 50_000)}
    malformed = {1: nested(1200, "1 2"), 2: nested(1200)[:-900], 3: f"{nested(1200)}]"}
    site.push("contact", valid | malformed)
    rejected = values(site.run(webhooks.webhook_rejections), "entity_key", "reason")
    assert rejected == [(str(key), "bad_payload") for key in malformed]
    assert values(site.run(crm_contacts), "contact_id", "name") == [
        (key, "top") for key in valid
    ]


def test_deeply_nested_payload_is_extracted_intact_from_envelope(spark):
    bodies = [("sale", f'{{"id": 7, "payload": {nested(3000)}}}'), ("sale", None)]
    requests_df = webhooks.parse_envelopes(
        frame(spark, "topic string, body string", *bodies), {}
    )
    assert values(requests_df, "entity_key", "payload") == [
        (None, None),
        ("7", nested(3000)),
    ]
    parsed_df = fields.with_parsed_json(
        frame(spark, "t string, x string", bodies[0]), "x", "x", any_depth=True
    )
    assert values(
        fields.shred(parsed_df, "x", {"p": fields.anything("payload")}), "p"
    ) == [nested(3000)]
