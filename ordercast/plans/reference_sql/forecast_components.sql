WITH {{saved_components}}
SELECT tp_code, ds, y_scale * g AS trend,
       CASE WHEN list_contains(list_transform(seasons, lambda x: x.name), 'daily') THEN y_scale * g * x_daily END AS daily,
       CASE WHEN list_contains(list_transform(seasons, lambda x: x.name), 'monthly') THEN y_scale * g * x_monthly END AS monthly,
       CASE WHEN list_contains(list_transform(seasons, lambda x: x.name), 'weekly') THEN y_scale * g * x_weekly END AS weekly,
       CASE WHEN list_contains(list_transform(seasons, lambda x: x.name), 'yearly') THEN y_scale * g * x_yearly END AS yearly,
       y_scale * g * x_holidays AS holidays
FROM component_parts
