(CASE WHEN {0} IS NULL OR {1} IS NULL OR {2} IS NULL THEN false ELSE coalesce(list_bool_and(list_transform(
    {0}, lambda ring, ring_number:
        NOT list_bool_or(list_transform(list_zip(ring[:-2], ring[2:]), lambda ends:
            (ends[1].lon - {1}) * (ends[2].lat - {2}) = (ends[2].lon - {1}) * (ends[1].lat - {2})
            AND (ends[1].lon - {1}) * (ends[2].lon - {1}) <= 0
            AND (ends[1].lat - {2}) * (ends[2].lat - {2}) <= 0))
        AND (ring_number = 1) = (len(list_filter(list_zip(ring[:-2], ring[2:]), lambda ends:
            (ends[1].lon > {1}) <> (ends[2].lon > {1})
            AND {2} < ends[1].lat
                + (ends[2].lat - ends[1].lat) * ({1} - ends[1].lon) / (ends[2].lon - ends[1].lon))) % 2 = 1)
)), false) END)
