"""Tail probabilities of Student's t distribution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS_PER_UNIT = 64
_HALF_STEPS = 224


def t_test_p_value(t_stat: str, dof: str) -> Column:
    """Return the two-sided p-value of a t statistic.

    ``dof`` (degrees of freedom) may be fractional. Returns null if it is less than 1.
    """
    return _two_sided_tail_probability(f"atan2(sqrt({dof}), abs({t_stat}))", dof)


def correlation_p_value(r: str, n: str) -> Column:
    """Return the two-sided p-value of a Pearson correlation over ``n`` pairs, or null if n < 3."""
    return _two_sided_tail_probability(
        f"acos(IF(abs({r}) > 1, 1, abs({r})))", f"({n} - 2)"
    )


def _two_sided_tail_probability(angle: str, dof: str) -> Column:
    """Compute the two-sided tail probability by numerical integration.

    With t = sqrt(dof) / tan(angle), the density of the angle is proportional to sin^(dof-1).
    Integrating the tail directly preserves the relative accuracy of very small p-values.
    """
    tail_sql = _sine_power_integral(angle, dof)
    total_sql = _sine_power_integral("pi() / 2", dof)
    return F.expr(f"IF({dof} >= 1, {tail_sql} / {total_sql}, NULL)")


def _sine_power_integral(upper: str, dof: str) -> str:
    """Build SQL that integrates sin^(dof-1) from 0 to ``upper`` by tanh-sinh quadrature.

    The result omits a constant factor.
    """
    grid_point = f"(step / {_STEPS_PER_UNIT})"
    tanh_arg = f"(pi() / 2 * sinh({grid_point}))"
    return f"""(({upper}) * aggregate(
        sequence(-{_HALF_STEPS}, {_HALF_STEPS}), 0D,
        (total, step) -> total + cosh({grid_point}) / pow(cosh({tanh_arg}), 2)
            * pow(sin(({upper}) / (1 + exp(-2 * {tanh_arg}))), {dof} - 1)))"""
