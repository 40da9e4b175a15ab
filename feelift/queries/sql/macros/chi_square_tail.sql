(CASE WHEN {0} = 0 THEN 1 WHEN {0} > 200 THEN 0 WHEN {0} > 0 THEN greatest(0, 1 - list_sum(list_transform(
    range(250), lambda term: exp(({1} / 2 + term) * ln({0} / 2) - {0} / 2 - lgamma({1} / 2 + term + 1))
))) END)
