"""Models as Spark Column expressions.

A model read by ``functions.pmml`` becomes one expression over the record
columns, so Catalyst can fold constants, prune columns and compile the whole
scorer into generated code with no Python in the plan. Missing values follow
one rule: a null or NaN input that the scorer reads gives a null result. Model
inputs with no record column read as the constant 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import pmml


def bound_inputs(fields, field_map: dict[str, str], nan_as_null: bool = True) -> dict[str, Column]:
    """Columns for model field names: the mapped record column, or 0.0 when unmapped."""
    out = {}
    for name in fields:
        if name in field_map:
            c = F.col(f"`{field_map[name]}`").cast("double")
            out[name] = F.nanvl(c, F.lit(None).cast("double")) if nan_as_null else c
        else:
            out[name] = F.lit(0.0)
    return out


def _power(x: Column, exponent: float) -> Column:
    return x if exponent == 1.0 else F.pow(x, F.lit(exponent))


def linear(model: pmml.Linear, x: dict[str, Column]) -> Column:
    """intercept + sum of coefficient * x^exponent, added in document order."""
    expr = F.lit(model.intercept)
    for name, coef, exponent in model.terms:
        expr = expr + F.lit(coef) * _power(x[name], exponent)
    return expr


def glm(model: pmml.Glm, x: dict[str, Column]) -> Column:
    """Sum over parameters of beta * product of x^exponent; identity link."""
    expr = F.lit(0.0)
    for beta, cells in model.terms:
        if cells:
            prod = None
            for name, exponent in cells:
                term = _power(x[name], exponent)
                prod = term if prod is None else prod * term
            expr = expr + F.lit(beta) * prod
        else:
            expr = expr + F.lit(beta)
    return expr


def _test(pred: tuple, x: dict[str, Column]) -> Column | None:
    kind = pred[0]
    if kind == "true":
        return None
    if kind == "false":
        return F.lit(False)
    _, name, op, value = pred
    v, c = x[name], F.lit(value)
    return {"lessOrEqual": v <= c, "greaterThan": v > c, "lessThan": v < c,
            "greaterOrEqual": v >= c, "equal": v == c, "notEqual": v != c}[op]


def leaves(root: pmml.Node) -> list[pmml.Node]:
    """Leaves in document order; a leaf's position is its index here."""
    out = []

    def walk(n):
        if not n.children:
            out.append(n)
        for c in n.children:
            walk(c)

    walk(root)
    return out


def leaf_index(tree: pmml.Tree, x: dict[str, Column]) -> Column:
    """Index of the reached leaf, or null for a missing test value or no true child."""
    counter = iter(range(1 << 30))

    def node_expr(n: pmml.Node) -> Column:
        if not n.children:
            return F.lit(next(counter))
        expr = None
        for child in n.children:
            t = _test(child.predicate, x)
            sub = node_expr(child)
            if t is None:
                expr = (F.when(F.lit(True), sub) if expr is None else expr.when(F.lit(True), sub))
                continue
            expr = (F.when(t.isNull(), F.lit(None)) if expr is None
                    else expr.when(t.isNull(), F.lit(None)))
            expr = expr.when(t, sub)
        return expr.otherwise(F.lit(None))

    root = tree.root
    top = _test(root.predicate, x)
    body = node_expr(root)
    if top is None:
        return body
    return F.when(top.isNull(), F.lit(None)).when(top, body).otherwise(F.lit(None))


def _pick(values: list, index: Column, dtype: str) -> Column:
    # The explicit null guard matters: element_at over a nullable CASE index
    # has been seen to return a non-null element for a null index.
    arr = F.array(*[F.lit(v).cast(dtype) for v in values])
    return F.when(index.isNull(), F.lit(None).cast(dtype)).otherwise(F.element_at(arr, index + 1))


def leaf_probabilities(tree: pmml.Tree) -> list[list[float | None]]:
    """Per class (declared order), per leaf: recordCount over the leaf's total."""
    table = []
    leaf_list = leaves(tree.root)
    for cls in tree.classes:
        row = []
        for leaf in leaf_list:
            total = sum(c for _, c in leaf.counts)
            mine = sum(c for v, c in leaf.counts if v == cls)
            row.append(mine / total if total > 0 else None)
        table.append(row)
    return table


def argmax_label(classes, probs: list[Column]) -> Column:
    """The class of the largest probability; the first declared wins a tie."""
    top = F.greatest(*probs) if len(probs) > 1 else probs[0]
    expr = None
    for cls, p in zip(classes, probs):
        expr = F.when(p == top, F.lit(cls)) if expr is None else expr.when(p == top, F.lit(cls))
    return F.when(F.greatest(*probs).isNull() if len(probs) > 1 else probs[0].isNull(),
                  F.lit(None).cast("string")).otherwise(expr)


def pmml_float(text: str | None) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def label_to_prediction(label: Column) -> Column:
    """A class label read as a double after trimming white space; null when not a number."""
    return F.trim(label).try_cast("double")


# Trees with more nodes than this are scored in NumPy: their CASE expression would
# outgrow the generated-code method size and run interpreted.
MAX_TREE_NODES = 511


def _nodes(node: pmml.Node) -> int:
    return 1 + sum(_nodes(c) for c in node.children)


def has_column_form(loaded: pmml.Loaded) -> bool:
    """Linear models, GLMs and single trees of bounded size compile to compact Columns."""
    m = loaded.model
    if isinstance(m, pmml.Tree):
        return _nodes(m.root) <= MAX_TREE_NODES
    return isinstance(m, pmml.Glm) or (isinstance(m, pmml.Linear) and not m.logistic)


def score_frame(df: DataFrame, loaded: pmml.Loaded, field_map: dict[str, str],
                keep: list[str], probabilities: bool = False) -> DataFrame:
    """``keep`` columns plus ``label`` and ``prediction`` (and ``probs`` on request).

    Tree walks are computed once per tree in their own projection and referred
    to by name afterwards, so no walk is copied into several expressions and
    every projection stays small enough for generated code. Networks are
    scored in NumPy batches (``functions.batch``) and have no Column form here.
    """
    m = loaded.model
    x = bound_inputs(loaded.info.inputs + pmml.used_fields(m), field_map)
    kept = [F.col(f"`{c}`") for c in keep]
    null_label = F.lit(None).cast("string")
    if isinstance(m, (pmml.Linear, pmml.Glm)):
        pred = linear(m, x) if isinstance(m, pmml.Linear) else glm(m, x)
        return df.select(*kept, null_label.alias("label"), pred.alias("prediction"))
    if isinstance(m, pmml.Tree):
        staged = df.select(*kept, leaf_index(m, x).alias("_leaf0"))
        leaf = F.col("_leaf0")
        if not m.classification:
            scores = [pmml_float(lf.score) for lf in leaves(m.root)]
            return staged.select(*kept, null_label.alias("label"),
                                 _pick(scores, leaf, "double").alias("prediction"))
        labels = [lf.score for lf in leaves(m.root)]
        extra = []
        if probabilities:
            extra = [F.array(*[_pick(row, leaf, "double") for row in leaf_probabilities(m)])
                     .alias("probs")]
        out = staged.select(*kept, _pick(labels, leaf, "string").alias("label"), *extra)
        return out.withColumn("prediction", label_to_prediction(F.col("label")))
    if isinstance(m, pmml.Forest):
        trees = [leaf_index(t, x).alias(f"_leaf{i}") for i, t in enumerate(m.trees)]
        staged = df.select(*kept, *trees)
        n = float(len(m.trees))
        tables = [leaf_probabilities(t) for t in m.trees]
        means = []
        for k in range(len(m.classes)):
            acc = None
            for i, table in enumerate(tables):
                p = _pick(table[k], F.col(f"_leaf{i}"), "double")
                acc = p if acc is None else acc + p
            means.append((acc / F.lit(n)).alias(f"_p{k}"))
        probs = staged.select(*kept, *means)
        pcols = [F.col(f"_p{k}") for k in range(len(m.classes))]
        extra = [F.array(*pcols).alias("probs")] if probabilities else []
        out = probs.select(*kept, argmax_label(m.classes, pcols).alias("label"), *extra)
        return out.withColumn("prediction", label_to_prediction(F.col("label")))
    raise TypeError(f"{type(m).__name__} has no Column form")
