SELECT site_id, origin, x_demand AS pool_1,
  list_transform(range(0, 84), lambda j: list_avg(x_demand[j * 2 + 1:j * 2 + 2])) AS pool_2,
  list_transform(range(0, 42), lambda j: list_avg(x_demand[j * 4 + 1:j * 4 + 4])) AS pool_4,
  list_transform(range(0, 21), lambda j: list_avg(x_demand[j * 8 + 1:j * 8 + 8])) AS pool_8,
  list_transform(range(0, 7), lambda j: list_avg(x_demand[j * 24 + 1:j * 24 + 24])) AS pool_24
FROM {sliding_sequences}
