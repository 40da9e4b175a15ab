round(round({0}, 11)::DECIMAL(28, 11), 6)::DOUBLE
