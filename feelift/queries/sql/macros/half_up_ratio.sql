(sign({0}) * sign({1}) * ((abs({0})::HUGEINT * 20000 + abs({1})) // nullif(2 * abs({1}), 0)) / 10000)
