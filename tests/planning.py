"""Access to physical plans."""

import contextlib
import io


def get_physical_plan(rows, mode="simple"):
    """The physical plan that ``explain`` prints."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode)
    return printed.getvalue()
