(sign({0}) * (
    abs({0})::HUGEINT * 10000 // nullif({1}, 0)
    + (2 * (abs({0})::HUGEINT * 10000 % nullif({1}, 0))
        + abs({0})::HUGEINT * 10000 // nullif({1}, 0) % 2 > {1})::INT
) / 10000)
