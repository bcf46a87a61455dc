"""Tail probabilities of the t, F and normal distributions as column expressions.

Spark SQL has no incomplete beta or error function, so these call the Apache
Commons Math special functions that ship with Spark through ``reflect``.  They
run once per test result row, never per event.  With I the regularised
incomplete beta function:

* two-sided t tail:  I(df / (df + t^2); df/2, 1/2)
* F upper tail:      I(d2 / (d2 + d1*F); d2/2, d1/2)
* two-sided normal:  erfc(|z| / sqrt(2))
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsekit.functions.dates import col_

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def regularized_beta(x, a, b) -> Column:
    x, a, b = (col_(v).cast("double") for v in (x, a, b))
    call = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(_finite(x) & _finite(a) & _finite(b) & (a > 0) & (b > 0), call)


def t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t, df = col_(t).cast("double"), col_(df).cast("double")
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(_finite(t) & (df > 0), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def f_upper_p(f, d1, d2) -> Column:
    """Upper-tail probability of the F distribution."""
    f, d1, d2 = col_(f).cast("double"), col_(d1).cast("double"), col_(d2).cast("double")
    p = regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
    return F.when(_finite(f) & (f >= 0) & (d1 > 0) & (d2 > 0), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_two_sided_p(z) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    z = col_(z).cast("double")
    call = F.reflect(F.lit(_ERF), F.lit("erfc"), F.abs(z) / math.sqrt(2.0)).cast("double")
    return F.when(_finite(z), F.least(call, F.lit(1.0)))
