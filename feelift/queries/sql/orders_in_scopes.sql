SELECT *, unnest([target_group, 'TGx_Non_TG'] || if(target_group = 'Non_TG', [], ['TS'])) AS scope
FROM clean_orders
