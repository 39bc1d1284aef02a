-- Topics routed per valid prompt by keyword, with the overview/alerts fallback.
WITH c AS (SELECT prompt_id, regexp_replace(prompt, '^\s+|\s+$', '', 'g') AS cleaned FROM prompts),
v AS (SELECT prompt_id, lower(cleaned) AS t FROM c WHERE cleaned <> '' AND length(cleaned) <= 2000),
k(topic, position, word) AS (VALUES
  ('supplier', 1, 'supplier'), ('supplier', 1, 'სუპლაიერ'), ('supplier', 1, 'მომწოდებელ'), ('supplier', 1, 'მომწოდებლ'),
  ('demand', 2, 'demand'), ('demand', 2, 'დemand'), ('demand', 2, 'მოთხოვნ'), ('demand', 2, 'გაყიდვ'),
  ('inventory', 3, 'stock'), ('inventory', 3, 'inventory'), ('inventory', 3, 'მარაგ'), ('inventory', 3, 'ინვენტარ'),
  ('operations', 4, 'otif'), ('operations', 4, 'waste'), ('operations', 4, 'service level'),
  ('operations', 4, 'lost sales'), ('operations', 4, 'expiry'),
  ('forecast', 5, 'forecast'), ('forecast', 5, 'პროგნოზ'), ('forecast', 5, 'wape'),
  ('weather', 6, 'weather'), ('weather', 6, 'rain'), ('weather', 6, 'temperature'), ('weather', 6, 'ამინ'),
  ('weather', 6, 'წვიმ'), ('weather', 6, 'ტემპერატურ'),
  ('alerts', 7, 'alert'), ('alerts', 7, 'risk'), ('alerts', 7, 'ანომალ'), ('alerts', 7, 'რისკ'), ('alerts', 7, 'გაფრთხილ')
),
m AS (SELECT DISTINCT v.prompt_id, k.topic, k.position FROM v JOIN k ON contains(v.t, k.word))
SELECT prompt_id, topic, CAST(position AS INTEGER) AS position FROM m
UNION ALL
SELECT prompt_id, f.topic, f.position FROM v, (VALUES ('overview', 1), ('alerts', 2)) f(topic, position)
WHERE prompt_id NOT IN (SELECT prompt_id FROM m)
