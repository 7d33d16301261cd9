"""The first gate, catalogue sectors and page cleaning on small examples."""

from __future__ import annotations

import os
from talentlake.operators import cleaning, gates


#: Made-up postings: title, description, declared work model, and the verdict that the first gate should give.
POSTINGS = [
    ("Engenheira de Dados", "Trabalho 100% remoto com Spark", None, (True, 100)),
    ("Analista de Dados Jr", "Vaga no centro da cidade", None, (False, 0)),
    ("Pessoa Desenvolvedora", "home office, Python", None, (True, 60)),
    ("Gerente de Loja", "Atendimento", "Remoto", (True, 30)),
    (None, None, None, (False, 0)),
]


def test_first_gate_gives_the_expected_verdicts(spark):
    rows = [(i, *posting[:3]) for i, posting in enumerate(POSTINGS)]
    judged = gates.gate_basic(spark.createDataFrame(rows, "i int, title string, description string, work_model string")).collect()
    assert {r.i: (r.is_valid, r.score) for r in judged} == {i: posting[3] for i, posting in enumerate(POSTINGS)}


# Made-up pages: boilerplate, noise classes, nested elements and an unclosed list.
PAGE = (
    "<html><head><title>t</title><style>.x{}</style><script>var a = '<div>';</script></head><body>"
    "<nav><a href='/'>Início</a></nav><header><p>Top</p></header><!-- note -->"
    "<main><h1>Engenheiro de Dados</h1><div class='heading lead'>Assine &amp; receba</div>"
    "<div class='Cookie-Banner'><p>aceite</p></div>"
    "<section><p>" + "Trabalho remoto com Python e Spark. " * 4 + "</p><ul><li>Plano<li>VR</ul></section></main>"
    "<aside>similares</aside><footer>rodapé</footer></body></html>"
)
SHORT = "<div><p>Curto &amp; direto</p><script>x</script></div>"


def test_clean_pages_tree_and_fallback(spark):
    df = spark.createDataFrame([("a", PAGE), ("b", SHORT), ("c", ""), ("d", None)], "record_id string, html string")
    out = {r["record_id"]: r["text"] for r in cleaning.clean_pages(df).collect()}
    lines = out["a"].split("\n")
    assert lines[:2] == ["t", "Engenheiro de Dados"] and lines[-2:] == ["Plano", "VR"]
    assert not any(w in out["a"] for w in ("Início", "Top", "Assine", "aceite", "similares", "rodapé", "var a"))
    assert out["b"] == "Curto & direto"
    assert out["c"] == "" and out["d"] == ""
