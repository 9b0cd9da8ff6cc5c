"""Let bindings for intermediate values within a single SQL expression."""


def let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates ``body`` with ``bindings`` in scope. Bindings may use earlier ones.

    Each binding is evaluated once per row. A column has no such guarantee: the optimizer may inline
    its expression into a lambda, which then re-evaluates it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
