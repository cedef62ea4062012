"""Reading PMML 4.3 documents into plain model parameters.

A document is parsed once into small dataclasses. Both scorer forms are built
from them: Spark Columns (``functions.columns``) and NumPy batch functions
(``functions.batch``). Only the model families served here are read; anything
else is reported as unsupported with a reason, so that admission can reject it.

Documents with a document type declaration or entity declarations are refused
before the tree is built, so no entity is ever expanded or fetched.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
import xml.parsers.expat
from dataclasses import dataclass, field

# Model elements that may appear at the top level of a PMML document.
MODEL_ELEMENTS = frozenset({
    "AnomalyDetectionModel", "AssociationModel", "BayesianNetworkModel", "BaselineModel",
    "ClusteringModel", "GaussianProcessModel", "GeneralRegressionModel", "MiningModel",
    "NaiveBayesModel", "NearestNeighborModel", "NeuralNetwork", "RegressionModel",
    "RuleSetModel", "SequenceModel", "Scorecard", "SupportVectorMachineModel",
    "TextModel", "TimeSeriesModel", "TreeModel",
})

SERVED_FAMILIES = ("RegressionModel", "GeneralRegressionModel", "TreeModel", "MiningModel",
                   "NeuralNetwork")


class PmmlError(ValueError):
    """A document that cannot be served, with the reason as message."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(elem, name: str):
    return [c for c in elem if _local(c.tag) == name]


def _child(elem, name: str):
    for c in elem:
        if _local(c.tag) == name:
            return c
    return None


def _reject_declarations(content: bytes) -> None:
    parser = xml.parsers.expat.ParserCreate()

    def refuse(*_args):
        raise PmmlError("document type or entity declarations are not accepted")

    parser.StartDoctypeDeclHandler = refuse
    parser.EntityDeclHandler = refuse
    try:
        parser.Parse(content, True)
    except xml.parsers.expat.ExpatError as exc:
        raise PmmlError(f"not well-formed XML: {exc}") from None


def parse_xml(content: bytes | None):
    """The root element of a well-formed document without a DTD, else ``PmmlError``."""
    if content is None:
        raise PmmlError("no inline content")
    if len(content) == 0:
        raise PmmlError("empty content")
    _reject_declarations(content)
    try:
        return ET.fromstring(content)
    except ET.ParseError as exc:
        raise PmmlError(f"not well-formed XML: {exc}") from None


def top_model(root):
    """The first model element directly under the root, or None."""
    for c in root:
        if _local(c.tag) in MODEL_ELEMENTS:
            return c
    return None


@dataclass(frozen=True)
class MiningField:
    name: str
    usage: str  # usageType, 'active' when absent


@dataclass(frozen=True)
class DocInfo:
    """What every served document declares, whatever its family."""
    family: str
    function_name: str | None
    mining_fields: tuple[MiningField, ...]
    dictionary: dict  # name -> (dataType, optype, tuple of declared values)

    @property
    def target(self) -> str | None:
        for f in self.mining_fields:
            if f.usage == "target":
                return f.name
        return None

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.mining_fields if f.usage != "target")

    @property
    def classes(self) -> tuple[str, ...]:
        t = self.target
        if t is None or t not in self.dictionary:
            return ()
        return self.dictionary[t][2]


def doc_info(root) -> DocInfo:
    """Dictionary and mining schema of the top-level model."""
    dictionary = {}
    dd = _child(root, "DataDictionary")
    if dd is not None:
        for f in _children(dd, "DataField"):
            values = tuple(v.get("value") for v in _children(f, "Value")
                           if v.get("property", "valid") == "valid")
            dictionary[f.get("name")] = (f.get("dataType"), f.get("optype"), values)
    model = top_model(root)
    if model is None:
        raise PmmlError("no model element")
    schema = _child(model, "MiningSchema")
    fields = ()
    if schema is not None:
        fields = tuple(MiningField(f.get("name"), f.get("usageType", "active"))
                       for f in _children(schema, "MiningField"))
    return DocInfo(_local(model.tag), model.get("functionName"), fields, dictionary)


# --- model parameters -------------------------------------------------------

@dataclass(frozen=True)
class Linear:
    inputs: tuple[str, ...]
    intercept: float
    terms: tuple[tuple[str, float, float], ...]  # (field, coefficient, exponent)
    logistic: bool = False  # the prediction is 1 / (1 + exp(-sum))


@dataclass(frozen=True)
class Categories:
    """A regression for each category of the target; together they give its probabilities."""
    inputs: tuple[str, ...]
    classes: tuple[str, ...]
    normalization: str  # none, logit or softmax
    tables: tuple[tuple[str, Linear], ...]


@dataclass(frozen=True)
class Glm:
    inputs: tuple[str, ...]
    link: str
    link_power: float | None
    # one entry per parameter with a beta: (beta, ((field, exponent), ...))
    terms: tuple[tuple[float, tuple[tuple[str, float], ...]], ...]


@dataclass(frozen=True)
class Node:
    predicate: tuple  # ('true',), ('false',), ('simple', field, operator, value)
    score: str | None
    counts: tuple[tuple[str, float], ...]
    children: tuple["Node", ...] = field(default=())


@dataclass(frozen=True)
class Tree:
    inputs: tuple[str, ...]
    classification: bool
    classes: tuple[str, ...]
    root: Node


@dataclass(frozen=True)
class Forest:
    inputs: tuple[str, ...]
    classes: tuple[str, ...]
    trees: tuple[Tree, ...]
    classification: bool = True


@dataclass(frozen=True)
class Layer:
    activation: str
    normalization: str
    neuron_ids: tuple[str, ...]
    biases: tuple[float, ...]
    weights: tuple[tuple[tuple[str, float], ...], ...]  # per neuron: (source id, weight)
    threshold: float = 0.0
    width: float | None = None
    altitude: float = 1.0


@dataclass(frozen=True)
class Network:
    inputs: tuple[str, ...]
    classes: tuple[str, ...]
    input_ids: tuple[str, ...]
    input_fields: tuple[str, ...]
    layers: tuple[Layer, ...]
    outputs: tuple[tuple[str, str], ...]  # (neuron id, class value)


Model = Linear | Categories | Glm | Tree | Forest | Network

NAMESPACE = "http://www.dmg.org/PMML-4_3"

_OPERATORS = {"lessOrEqual", "greaterThan", "lessThan", "greaterOrEqual", "equal", "notEqual"}


def _num(value, what: str) -> float:
    try:
        return float(value)
    except (TypeError, ValueError):
        raise PmmlError(f"{what} is not a number: {value!r}") from None


def _regression(model, inputs, classes) -> Linear | Categories:
    tables, method = _children(model, "RegressionTable"), model.get("normalizationMethod", "none")
    if not tables:
        raise PmmlError("RegressionModel without RegressionTable")
    if method not in ("none", "logit", "softmax"):
        raise PmmlError(f"normalization {method!r} is not supported")
    if model.get("functionName") != "classification":
        return _linear(tables[0], inputs, method != "none")
    named = [t.get("targetCategory") for t in tables]
    if len(tables) < 2 or len(set(named)) < len(named) or not set(named) <= set(classes):
        raise PmmlError("a classification needs a regression table for each of its categories")
    if method == "logit" and len(tables) != 2:
        raise PmmlError("logit needs two categories")
    return Categories(inputs, classes, method, tuple((c, _linear(t, inputs)) for c, t in zip(named, tables)))


def _linear(table, inputs, logistic: bool = False) -> Linear:
    terms = []
    for p in _children(table, "NumericPredictor"):
        terms.append((p.get("name"), _num(p.get("coefficient"), "coefficient"),
                      _num(p.get("exponent", "1"), "exponent")))
    if _children(table, "CategoricalPredictor") or _children(table, "PredictorTerm"):
        raise PmmlError("categorical predictors and interaction terms are not supported")
    return Linear(inputs, _num(table.get("intercept", "0"), "intercept"), tuple(terms), logistic)


def _glm(model, inputs) -> Glm:
    cells: dict[str, list[tuple[str, float]]] = {}
    ppm = _child(model, "PPMatrix")
    if ppm is not None:
        for c in _children(ppm, "PPCell"):
            cells.setdefault(c.get("parameterName"), []).append(
                (c.get("predictorName"), _num(c.get("value"), "PPCell value")))
    factors = _child(model, "FactorList")
    if factors is not None and len(_children(factors, "Predictor")):
        raise PmmlError("categorical factors are not supported")
    pm = _child(model, "ParamMatrix")
    terms = []
    if pm is not None:
        for c in _children(pm, "PCell"):
            name = c.get("parameterName")
            terms.append((_num(c.get("beta"), "beta"), tuple(cells.get(name, ()))))
    link = model.get("linkFunction", "identity")
    power = model.get("linkParameter")
    return Glm(inputs, link, None if power is None else _num(power, "linkParameter"), tuple(terms))


def _predicate(node) -> tuple:
    for c in node:
        tag = _local(c.tag)
        if tag == "True":
            return ("true",)
        if tag == "False":
            return ("false",)
        if tag == "SimplePredicate":
            op = c.get("operator")
            if op not in _OPERATORS:
                raise PmmlError(f"predicate operator {op!r} is not supported")
            return ("simple", c.get("field"), op, _num(c.get("value"), "split value"))
        if tag in ("CompoundPredicate", "SimpleSetPredicate"):
            raise PmmlError(f"{tag} is not supported")
    raise PmmlError("tree node without predicate")


def _node(elem) -> Node:
    counts = tuple((d.get("value"), _num(d.get("recordCount"), "recordCount"))
                   for d in _children(elem, "ScoreDistribution"))
    kids = tuple(_node(c) for c in _children(elem, "Node"))
    return Node(_predicate(elem), elem.get("score"), counts, kids)


def _tree(model, inputs, classes) -> Tree:
    root = _child(model, "Node")
    if root is None:
        raise PmmlError("TreeModel without Node")
    return Tree(inputs, model.get("functionName") == "classification", classes, _node(root))


def _forest(model, inputs, classes) -> Forest:
    classification = model.get("functionName") == "classification"
    seg = _child(model, "Segmentation")
    if seg is None:
        raise PmmlError("MiningModel without Segmentation")
    if seg.get("multipleModelMethod") != "average":
        raise PmmlError(f"segmentation method {seg.get('multipleModelMethod')!r} is not supported")
    trees = []
    for s in _children(seg, "Segment"):
        pred = _predicate(s)
        if pred != ("true",):
            raise PmmlError("segments with predicates other than True are not supported")
        sub = [c for c in s if _local(c.tag) in MODEL_ELEMENTS]
        if len(sub) != 1 or _local(sub[0].tag) != "TreeModel":
            raise PmmlError("only forests of TreeModel segments are supported")
        trees.append(_tree(sub[0], inputs, classes))
        if trees[-1].classification != classification:
            raise PmmlError("the trees of a forest must have its function")
    if not trees:
        raise PmmlError("MiningModel without segments")
    return Forest(inputs, classes, tuple(trees), classification)


def _network(model, inputs, classes) -> Network:
    ni = _child(model, "NeuralInputs")
    if ni is None:
        raise PmmlError("NeuralNetwork without NeuralInputs")
    ids, fields = [], []
    for n in _children(ni, "NeuralInput"):
        df = _child(n, "DerivedField")
        ref = None if df is None else _child(df, "FieldRef")
        if ref is None:
            raise PmmlError("only FieldRef neural inputs are supported")
        ids.append(n.get("id"))
        fields.append(ref.get("field"))
    default_act = model.get("activationFunction", "logistic")
    default_norm = model.get("normalizationMethod", "none")
    layers = []
    for layer in _children(model, "NeuralLayer"):
        nid, bias, wts = [], [], []
        for n in _children(layer, "Neuron"):
            nid.append(n.get("id"))
            bias.append(_num(n.get("bias", "0"), "bias"))
            wts.append(tuple((c.get("from"), _num(c.get("weight"), "weight"))
                             for c in _children(n, "Con")))
        width = layer.get("width", model.get("width"))
        layers.append(Layer(layer.get("activationFunction", default_act),
                            layer.get("normalizationMethod", default_norm),
                            tuple(nid), tuple(bias), tuple(wts),
                            _num(layer.get("threshold", model.get("threshold", "0")), "threshold"),
                            None if width is None else _num(width, "width"),
                            _num(layer.get("altitude", model.get("altitude", "1")), "altitude")))
    outs = []
    no = _child(model, "NeuralOutputs")
    if no is not None:
        for o in _children(no, "NeuralOutput"):
            df = _child(o, "DerivedField")
            nd = None if df is None else _child(df, "NormDiscretize")
            if nd is None:
                ref = None if df is None else _child(df, "FieldRef")
                if ref is None:
                    raise PmmlError("neural output without NormDiscretize or FieldRef")
                outs.append((o.get("outputNeuron"), None))
            else:
                outs.append((o.get("outputNeuron"), nd.get("value")))
    if not layers:
        raise PmmlError("NeuralNetwork without layers")
    return Network(inputs, classes, tuple(ids), tuple(fields), tuple(layers), tuple(outs))


@dataclass(frozen=True)
class Loaded:
    """A document that passed admission: its declarations and its parameters."""
    info: DocInfo
    model: Model

    @property
    def family(self) -> str:
        return self.info.family

    @property
    def classification(self) -> bool:
        m = self.model
        return isinstance(m, (Categories, Network)) or (isinstance(m, (Tree, Forest)) and m.classification)


def load(content: bytes | None) -> Loaded:
    """Parse and check one PMML document; raise ``PmmlError`` with the reason."""
    root = parse_xml(content)
    if _local(root.tag) != "PMML":
        raise PmmlError(f"root element is {_local(root.tag)!r}, not PMML")
    if root.tag != f"{{{NAMESPACE}}}PMML" or root.get("version") != "4.3":
        raise PmmlError("not a PMML 4.3 document")
    if any(_local(e.tag) in ("LocalTransformations", "TransformationDictionary") and len(e) for e in root.iter()):
        raise PmmlError("derived fields are not supported")
    info = doc_info(root)
    if info.family not in SERVED_FAMILIES:
        raise PmmlError(f"model kind {info.family} is not supported")
    if info.target is None:
        raise PmmlError("no target field in the mining schema")
    missing = [f.name for f in info.mining_fields if f.name not in info.dictionary]
    if missing:
        raise PmmlError(f"fields not declared in the data dictionary: {', '.join(missing)}")
    model = top_model(root)
    inputs = info.inputs
    classes = info.classes
    if info.family == "RegressionModel":
        params = _regression(model, inputs, classes)
    elif info.family == "GeneralRegressionModel":
        params = _glm(model, inputs)
        if params.link != "identity":
            raise PmmlError(f"link function {params.link!r} is not supported")
    elif info.family == "TreeModel":
        params = _tree(model, inputs, classes)
    elif info.family == "MiningModel":
        params = _forest(model, inputs, classes)
    else:
        params = _network(model, inputs, classes)
        if any(c is None for _, c in params.outputs):
            raise PmmlError("regression networks are not supported")
    return Loaded(info, params)


def used_fields(model: Model) -> tuple[str, ...]:
    """Model field names the scorer reads, in first-use order."""
    seen: dict[str, None] = {}

    def walk(node: Node):
        if node.predicate[0] == "simple":
            seen.setdefault(node.predicate[1])
        for c in node.children:
            walk(c)

    if isinstance(model, Linear):
        for f, _, _ in model.terms:
            seen.setdefault(f)
    elif isinstance(model, Categories):
        for _, table in model.tables:
            for f, _, _ in table.terms:
                seen.setdefault(f)
    elif isinstance(model, Glm):
        for _, cells in model.terms:
            for f, _ in cells:
                seen.setdefault(f)
    elif isinstance(model, Tree):
        walk(model.root)
    elif isinstance(model, Forest):
        for t in model.trees:
            walk(t.root)
    else:
        for f in model.input_fields:
            seen.setdefault(f)
    return tuple(seen)
