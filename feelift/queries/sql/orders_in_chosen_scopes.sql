SELECT *, unnest([target_group] || CASE
    WHEN target_group IN ('TG1', 'TG2', 'TG3', 'TG4') THEN ['TGx_Non_TG', 'TS']
    WHEN target_group = 'Non_TG' THEN ['TGx_Non_TG'] ELSE [] END) AS scope
FROM clean_orders
