round(({0}) * 1e6)::HUGEINT
