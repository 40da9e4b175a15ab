(CASE WHEN {0} <= {1} AND {2} <= {3} AND {1} > 0 AND {3} > 0 AND {0} + {2} BETWEEN 1 AND {1} + {3} - 1
    THEN ({0} * {3} - {2} * {1}) ** 2 * ({1} + {3}) / {1} / {3} / ({0} + {2}) / ({1} + {3} - {0} - {2}) END)
