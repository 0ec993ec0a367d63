-- The scored food catalogue: one 41-column row per kept food, computed in SQL.
WITH tracked(nutrient_id, nutrient) AS (VALUES
    (1008, 'energy_kcal'),
    (1003, 'protein_g'),
    (1004, 'fat_g'),
    (1005, 'carbs_g'),
    (1079, 'fiber_g'),
    (2000, 'sugars_g'),
    (1093, 'sodium_mg'),
    (1087, 'calcium_mg'),
    (1089, 'iron_mg'),
    (1114, 'vitamin_d_ug'),
    (1162, 'vitamin_c_mg'),
    (1175, 'vitamin_b6_mg'),
    (1178, 'vitamin_b12_ug'),
    (1109, 'vitamin_e_mg'),
    (1106, 'vitamin_a_ug'),
    (1092, 'potassium_mg'),
    (1091, 'phosphorus_mg'),
    (1090, 'magnesium_mg'),
    (1095, 'zinc_mg'),
    (1253, 'cholesterol_mg'),
    (1258, 'saturated_fat_g'),
    (1292, 'monounsaturated_fat_g'),
    (1293, 'polyunsaturated_fat_g')),
matrix AS (
  SELECT fn.fdc_id,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'energy_kcal') AS energy_kcal,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'protein_g') AS protein_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'fat_g') AS fat_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'carbs_g') AS carbs_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'fiber_g') AS fiber_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'sugars_g') AS sugars_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'sodium_mg') AS sodium_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'calcium_mg') AS calcium_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'iron_mg') AS iron_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'vitamin_d_ug') AS vitamin_d_ug,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'vitamin_c_mg') AS vitamin_c_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'vitamin_b6_mg') AS vitamin_b6_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'vitamin_b12_ug') AS vitamin_b12_ug,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'vitamin_e_mg') AS vitamin_e_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'vitamin_a_ug') AS vitamin_a_ug,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'potassium_mg') AS potassium_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'phosphorus_mg') AS phosphorus_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'magnesium_mg') AS magnesium_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'zinc_mg') AS zinc_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'cholesterol_mg') AS cholesterol_mg,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'saturated_fat_g') AS saturated_fat_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'monounsaturated_fat_g') AS monounsaturated_fat_g,
    avg(fn.amount) FILTER (WHERE t.nutrient = 'polyunsaturated_fat_g') AS polyunsaturated_fat_g
  FROM food_nutrient fn JOIN tracked t ON fn.nutrient_id = t.nutrient_id
  GROUP BY fn.fdc_id),
portions AS (
  SELECT fdc_id, min(gram_weight) AS serving_gram_weight,
    first(portion_description ORDER BY gram_weight, portion_description)
      FILTER (WHERE portion_description IS NOT NULL) AS serving_description
  FROM (SELECT fdc_id, gram_weight, portion_description FROM food_portion WHERE gram_weight IS NOT NULL)
  GROUP BY fdc_id),
kept AS (
  SELECT m.fdc_id,
    CASE WHEN m.energy_kcal < 0 THEN 0.0 ELSE m.energy_kcal END AS energy_kcal,
    CASE WHEN m.protein_g < 0 THEN 0.0 ELSE m.protein_g END AS protein_g,
    CASE WHEN m.fat_g < 0 THEN 0.0 ELSE m.fat_g END AS fat_g,
    CASE WHEN m.carbs_g < 0 THEN 0.0 ELSE m.carbs_g END AS carbs_g,
    CASE WHEN m.fiber_g < 0 THEN 0.0 ELSE m.fiber_g END AS fiber_g,
    CASE WHEN m.sugars_g < 0 THEN 0.0 ELSE m.sugars_g END AS sugars_g,
    CASE WHEN m.sodium_mg < 0 THEN 0.0 ELSE m.sodium_mg END AS sodium_mg,
    CASE WHEN m.calcium_mg < 0 THEN 0.0 ELSE m.calcium_mg END AS calcium_mg,
    CASE WHEN m.iron_mg < 0 THEN 0.0 ELSE m.iron_mg END AS iron_mg,
    CASE WHEN m.vitamin_d_ug < 0 THEN 0.0 ELSE m.vitamin_d_ug END AS vitamin_d_ug,
    CASE WHEN m.vitamin_c_mg < 0 THEN 0.0 ELSE m.vitamin_c_mg END AS vitamin_c_mg,
    CASE WHEN m.vitamin_b6_mg < 0 THEN 0.0 ELSE m.vitamin_b6_mg END AS vitamin_b6_mg,
    CASE WHEN m.vitamin_b12_ug < 0 THEN 0.0 ELSE m.vitamin_b12_ug END AS vitamin_b12_ug,
    CASE WHEN m.vitamin_e_mg < 0 THEN 0.0 ELSE m.vitamin_e_mg END AS vitamin_e_mg,
    CASE WHEN m.vitamin_a_ug < 0 THEN 0.0 ELSE m.vitamin_a_ug END AS vitamin_a_ug,
    CASE WHEN m.potassium_mg < 0 THEN 0.0 ELSE m.potassium_mg END AS potassium_mg,
    CASE WHEN m.phosphorus_mg < 0 THEN 0.0 ELSE m.phosphorus_mg END AS phosphorus_mg,
    CASE WHEN m.magnesium_mg < 0 THEN 0.0 ELSE m.magnesium_mg END AS magnesium_mg,
    CASE WHEN m.zinc_mg < 0 THEN 0.0 ELSE m.zinc_mg END AS zinc_mg,
    CASE WHEN m.cholesterol_mg < 0 THEN 0.0 ELSE m.cholesterol_mg END AS cholesterol_mg,
    CASE WHEN m.saturated_fat_g < 0 THEN 0.0 ELSE m.saturated_fat_g END AS saturated_fat_g,
    CASE WHEN m.monounsaturated_fat_g < 0 THEN 0.0 ELSE m.monounsaturated_fat_g END AS monounsaturated_fat_g,
    CASE WHEN m.polyunsaturated_fat_g < 0 THEN 0.0 ELSE m.polyunsaturated_fat_g END AS polyunsaturated_fat_g,
    f.description, f.food_category_id, f.data_type, c.description AS category_name,
    coalesce(p.serving_gram_weight, 100.0) AS serving_gram_weight, p.serving_description
  FROM matrix m
  LEFT JOIN food f ON f.fdc_id = m.fdc_id
  LEFT JOIN food_category c ON c.id = f.food_category_id
  LEFT JOIN portions p ON p.fdc_id = m.fdc_id
  WHERE f.description IS NOT NULL AND coalesce(m.energy_kcal, m.protein_g, m.fat_g, m.carbs_g, m.fiber_g, m.sugars_g, m.sodium_mg, m.calcium_mg, m.iron_mg, m.vitamin_d_ug, m.vitamin_c_mg, m.vitamin_b6_mg, m.vitamin_b12_ug, m.vitamin_e_mg, m.vitamin_a_ug, m.potassium_mg, m.phosphorus_mg, m.magnesium_mg, m.zinc_mg, m.cholesterol_mg, m.saturated_fat_g, m.monounsaturated_fat_g, m.polyunsaturated_fat_g) IS NOT NULL),
caps AS (
  SELECT quantile_cont(energy_kcal, 0.999) AS energy_kcal,
    quantile_cont(protein_g, 0.999) AS protein_g,
    quantile_cont(fat_g, 0.999) AS fat_g,
    quantile_cont(carbs_g, 0.999) AS carbs_g,
    quantile_cont(fiber_g, 0.999) AS fiber_g,
    quantile_cont(sugars_g, 0.999) AS sugars_g,
    quantile_cont(sodium_mg, 0.999) AS sodium_mg,
    quantile_cont(calcium_mg, 0.999) AS calcium_mg,
    quantile_cont(iron_mg, 0.999) AS iron_mg,
    quantile_cont(vitamin_d_ug, 0.999) AS vitamin_d_ug,
    quantile_cont(vitamin_c_mg, 0.999) AS vitamin_c_mg,
    quantile_cont(vitamin_b6_mg, 0.999) AS vitamin_b6_mg,
    quantile_cont(vitamin_b12_ug, 0.999) AS vitamin_b12_ug,
    quantile_cont(vitamin_e_mg, 0.999) AS vitamin_e_mg,
    quantile_cont(vitamin_a_ug, 0.999) AS vitamin_a_ug,
    quantile_cont(potassium_mg, 0.999) AS potassium_mg,
    quantile_cont(phosphorus_mg, 0.999) AS phosphorus_mg,
    quantile_cont(magnesium_mg, 0.999) AS magnesium_mg,
    quantile_cont(zinc_mg, 0.999) AS zinc_mg,
    quantile_cont(cholesterol_mg, 0.999) AS cholesterol_mg,
    quantile_cont(saturated_fat_g, 0.999) AS saturated_fat_g,
    quantile_cont(monounsaturated_fat_g, 0.999) AS monounsaturated_fat_g,
    quantile_cont(polyunsaturated_fat_g, 0.999) AS polyunsaturated_fat_g FROM kept),
capped AS (
  SELECT k.fdc_id, k.description, k.food_category_id, k.data_type, k.category_name,
    k.serving_gram_weight, k.serving_description,
    CASE WHEN k.energy_kcal > caps.energy_kcal THEN caps.energy_kcal ELSE k.energy_kcal END AS energy_kcal,
    CASE WHEN k.protein_g > caps.protein_g THEN caps.protein_g ELSE k.protein_g END AS protein_g,
    CASE WHEN k.fat_g > caps.fat_g THEN caps.fat_g ELSE k.fat_g END AS fat_g,
    CASE WHEN k.carbs_g > caps.carbs_g THEN caps.carbs_g ELSE k.carbs_g END AS carbs_g,
    CASE WHEN k.fiber_g > caps.fiber_g THEN caps.fiber_g ELSE k.fiber_g END AS fiber_g,
    CASE WHEN k.sugars_g > caps.sugars_g THEN caps.sugars_g ELSE k.sugars_g END AS sugars_g,
    CASE WHEN k.sodium_mg > caps.sodium_mg THEN caps.sodium_mg ELSE k.sodium_mg END AS sodium_mg,
    CASE WHEN k.calcium_mg > caps.calcium_mg THEN caps.calcium_mg ELSE k.calcium_mg END AS calcium_mg,
    CASE WHEN k.iron_mg > caps.iron_mg THEN caps.iron_mg ELSE k.iron_mg END AS iron_mg,
    CASE WHEN k.vitamin_d_ug > caps.vitamin_d_ug THEN caps.vitamin_d_ug ELSE k.vitamin_d_ug END AS vitamin_d_ug,
    CASE WHEN k.vitamin_c_mg > caps.vitamin_c_mg THEN caps.vitamin_c_mg ELSE k.vitamin_c_mg END AS vitamin_c_mg,
    CASE WHEN k.vitamin_b6_mg > caps.vitamin_b6_mg THEN caps.vitamin_b6_mg ELSE k.vitamin_b6_mg END AS vitamin_b6_mg,
    CASE WHEN k.vitamin_b12_ug > caps.vitamin_b12_ug THEN caps.vitamin_b12_ug ELSE k.vitamin_b12_ug END AS vitamin_b12_ug,
    CASE WHEN k.vitamin_e_mg > caps.vitamin_e_mg THEN caps.vitamin_e_mg ELSE k.vitamin_e_mg END AS vitamin_e_mg,
    CASE WHEN k.vitamin_a_ug > caps.vitamin_a_ug THEN caps.vitamin_a_ug ELSE k.vitamin_a_ug END AS vitamin_a_ug,
    CASE WHEN k.potassium_mg > caps.potassium_mg THEN caps.potassium_mg ELSE k.potassium_mg END AS potassium_mg,
    CASE WHEN k.phosphorus_mg > caps.phosphorus_mg THEN caps.phosphorus_mg ELSE k.phosphorus_mg END AS phosphorus_mg,
    CASE WHEN k.magnesium_mg > caps.magnesium_mg THEN caps.magnesium_mg ELSE k.magnesium_mg END AS magnesium_mg,
    CASE WHEN k.zinc_mg > caps.zinc_mg THEN caps.zinc_mg ELSE k.zinc_mg END AS zinc_mg,
    CASE WHEN k.cholesterol_mg > caps.cholesterol_mg THEN caps.cholesterol_mg ELSE k.cholesterol_mg END AS cholesterol_mg,
    CASE WHEN k.saturated_fat_g > caps.saturated_fat_g THEN caps.saturated_fat_g ELSE k.saturated_fat_g END AS saturated_fat_g,
    CASE WHEN k.monounsaturated_fat_g > caps.monounsaturated_fat_g THEN caps.monounsaturated_fat_g ELSE k.monounsaturated_fat_g END AS monounsaturated_fat_g,
    CASE WHEN k.polyunsaturated_fat_g > caps.polyunsaturated_fat_g THEN caps.polyunsaturated_fat_g ELSE k.polyunsaturated_fat_g END AS polyunsaturated_fat_g
  FROM kept k CROSS JOIN caps),
cat_med AS (
  SELECT category_name, median(energy_kcal) AS energy_kcal,
    median(protein_g) AS protein_g,
    median(fat_g) AS fat_g,
    median(carbs_g) AS carbs_g,
    median(fiber_g) AS fiber_g,
    median(sugars_g) AS sugars_g,
    median(sodium_mg) AS sodium_mg,
    median(calcium_mg) AS calcium_mg,
    median(iron_mg) AS iron_mg,
    median(vitamin_d_ug) AS vitamin_d_ug,
    median(vitamin_c_mg) AS vitamin_c_mg,
    median(vitamin_b6_mg) AS vitamin_b6_mg,
    median(vitamin_b12_ug) AS vitamin_b12_ug,
    median(vitamin_e_mg) AS vitamin_e_mg,
    median(vitamin_a_ug) AS vitamin_a_ug,
    median(potassium_mg) AS potassium_mg,
    median(phosphorus_mg) AS phosphorus_mg,
    median(magnesium_mg) AS magnesium_mg,
    median(zinc_mg) AS zinc_mg,
    median(cholesterol_mg) AS cholesterol_mg,
    median(saturated_fat_g) AS saturated_fat_g,
    median(monounsaturated_fat_g) AS monounsaturated_fat_g,
    median(polyunsaturated_fat_g) AS polyunsaturated_fat_g
  FROM capped WHERE category_name IS NOT NULL GROUP BY category_name),
all_med AS (
  SELECT median(energy_kcal) AS energy_kcal,
    median(protein_g) AS protein_g,
    median(fat_g) AS fat_g,
    median(carbs_g) AS carbs_g,
    median(fiber_g) AS fiber_g,
    median(sugars_g) AS sugars_g,
    median(sodium_mg) AS sodium_mg,
    median(calcium_mg) AS calcium_mg,
    median(iron_mg) AS iron_mg,
    median(vitamin_d_ug) AS vitamin_d_ug,
    median(vitamin_c_mg) AS vitamin_c_mg,
    median(vitamin_b6_mg) AS vitamin_b6_mg,
    median(vitamin_b12_ug) AS vitamin_b12_ug,
    median(vitamin_e_mg) AS vitamin_e_mg,
    median(vitamin_a_ug) AS vitamin_a_ug,
    median(potassium_mg) AS potassium_mg,
    median(phosphorus_mg) AS phosphorus_mg,
    median(magnesium_mg) AS magnesium_mg,
    median(zinc_mg) AS zinc_mg,
    median(cholesterol_mg) AS cholesterol_mg,
    median(saturated_fat_g) AS saturated_fat_g,
    median(monounsaturated_fat_g) AS monounsaturated_fat_g,
    median(polyunsaturated_fat_g) AS polyunsaturated_fat_g FROM capped),
imputed AS (
  SELECT c.fdc_id, c.description, c.food_category_id, c.data_type, c.category_name,
    c.serving_gram_weight, c.serving_description,
    coalesce(c.energy_kcal, cm.energy_kcal, am.energy_kcal, 0.0) AS energy_kcal,
    coalesce(c.protein_g, cm.protein_g, am.protein_g, 0.0) AS protein_g,
    coalesce(c.fat_g, cm.fat_g, am.fat_g, 0.0) AS fat_g,
    coalesce(c.carbs_g, cm.carbs_g, am.carbs_g, 0.0) AS carbs_g,
    coalesce(c.fiber_g, cm.fiber_g, am.fiber_g, 0.0) AS fiber_g,
    coalesce(c.sugars_g, cm.sugars_g, am.sugars_g, 0.0) AS sugars_g,
    coalesce(c.sodium_mg, cm.sodium_mg, am.sodium_mg, 0.0) AS sodium_mg,
    coalesce(c.calcium_mg, cm.calcium_mg, am.calcium_mg, 0.0) AS calcium_mg,
    coalesce(c.iron_mg, cm.iron_mg, am.iron_mg, 0.0) AS iron_mg,
    coalesce(c.vitamin_d_ug, cm.vitamin_d_ug, am.vitamin_d_ug, 0.0) AS vitamin_d_ug,
    coalesce(c.vitamin_c_mg, cm.vitamin_c_mg, am.vitamin_c_mg, 0.0) AS vitamin_c_mg,
    coalesce(c.vitamin_b6_mg, cm.vitamin_b6_mg, am.vitamin_b6_mg, 0.0) AS vitamin_b6_mg,
    coalesce(c.vitamin_b12_ug, cm.vitamin_b12_ug, am.vitamin_b12_ug, 0.0) AS vitamin_b12_ug,
    coalesce(c.vitamin_e_mg, cm.vitamin_e_mg, am.vitamin_e_mg, 0.0) AS vitamin_e_mg,
    coalesce(c.vitamin_a_ug, cm.vitamin_a_ug, am.vitamin_a_ug, 0.0) AS vitamin_a_ug,
    coalesce(c.potassium_mg, cm.potassium_mg, am.potassium_mg, 0.0) AS potassium_mg,
    coalesce(c.phosphorus_mg, cm.phosphorus_mg, am.phosphorus_mg, 0.0) AS phosphorus_mg,
    coalesce(c.magnesium_mg, cm.magnesium_mg, am.magnesium_mg, 0.0) AS magnesium_mg,
    coalesce(c.zinc_mg, cm.zinc_mg, am.zinc_mg, 0.0) AS zinc_mg,
    coalesce(c.cholesterol_mg, cm.cholesterol_mg, am.cholesterol_mg, 0.0) AS cholesterol_mg,
    coalesce(c.saturated_fat_g, cm.saturated_fat_g, am.saturated_fat_g, 0.0) AS saturated_fat_g,
    coalesce(c.monounsaturated_fat_g, cm.monounsaturated_fat_g, am.monounsaturated_fat_g, 0.0) AS monounsaturated_fat_g,
    coalesce(c.polyunsaturated_fat_g, cm.polyunsaturated_fat_g, am.polyunsaturated_fat_g, 0.0) AS polyunsaturated_fat_g
  FROM capped c LEFT JOIN cat_med cm ON cm.category_name = c.category_name CROSS JOIN all_med am),
ranges AS (
  SELECT min(calcium_mg) AS calcium_mg_min, max(calcium_mg) AS calcium_mg_max, min(iron_mg) AS iron_mg_min, max(iron_mg) AS iron_mg_max, min(vitamin_c_mg) AS vitamin_c_mg_min, max(vitamin_c_mg) AS vitamin_c_mg_max, min(vitamin_d_ug) AS vitamin_d_ug_min, max(vitamin_d_ug) AS vitamin_d_ug_max, min(vitamin_a_ug) AS vitamin_a_ug_min, max(vitamin_a_ug) AS vitamin_a_ug_max, min(potassium_mg) AS potassium_mg_min, max(potassium_mg) AS potassium_mg_max, min(magnesium_mg) AS magnesium_mg_min, max(magnesium_mg) AS magnesium_mg_max, min(zinc_mg) AS zinc_mg_min, max(zinc_mg) AS zinc_mg_max FROM imputed),
scored AS (
  SELECT i.*,
    (CASE WHEN r.calcium_mg_max = r.calcium_mg_min THEN 0.0 ELSE (i.calcium_mg - r.calcium_mg_min) / (r.calcium_mg_max - r.calcium_mg_min) END + CASE WHEN r.iron_mg_max = r.iron_mg_min THEN 0.0 ELSE (i.iron_mg - r.iron_mg_min) / (r.iron_mg_max - r.iron_mg_min) END + CASE WHEN r.vitamin_c_mg_max = r.vitamin_c_mg_min THEN 0.0 ELSE (i.vitamin_c_mg - r.vitamin_c_mg_min) / (r.vitamin_c_mg_max - r.vitamin_c_mg_min) END + CASE WHEN r.vitamin_d_ug_max = r.vitamin_d_ug_min THEN 0.0 ELSE (i.vitamin_d_ug - r.vitamin_d_ug_min) / (r.vitamin_d_ug_max - r.vitamin_d_ug_min) END + CASE WHEN r.vitamin_a_ug_max = r.vitamin_a_ug_min THEN 0.0 ELSE (i.vitamin_a_ug - r.vitamin_a_ug_min) / (r.vitamin_a_ug_max - r.vitamin_a_ug_min) END + CASE WHEN r.potassium_mg_max = r.potassium_mg_min THEN 0.0 ELSE (i.potassium_mg - r.potassium_mg_min) / (r.potassium_mg_max - r.potassium_mg_min) END + CASE WHEN r.magnesium_mg_max = r.magnesium_mg_min THEN 0.0 ELSE (i.magnesium_mg - r.magnesium_mg_min) / (r.magnesium_mg_max - r.magnesium_mg_min) END + CASE WHEN r.zinc_mg_max = r.zinc_mg_min THEN 0.0 ELSE (i.zinc_mg - r.zinc_mg_min) / (r.zinc_mg_max - r.zinc_mg_min) END) / (i.energy_kcal + 1e-6) * 100.0 AS nutrient_density_score,
    i.protein_g / (i.energy_kcal + 1e-6) AS protein_per_calorie,
    least(greatest(i.carbs_g / (i.fiber_g + 1e-6), 0.0), 100.0) AS carb_to_fiber_ratio,
    least(greatest((i.monounsaturated_fat_g + i.polyunsaturated_fat_g) / (i.fat_g + 1e-6), 0.0), 1.0) AS fat_quality_ratio,
    i.protein_g + i.fat_g + i.carbs_g + 1e-6 AS macro_total
  FROM imputed i CROSS JOIN ranges r)
SELECT fdc_id,
  energy_kcal,
    protein_g,
    fat_g,
    carbs_g,
    fiber_g,
    sugars_g,
    sodium_mg,
    calcium_mg,
    iron_mg,
    vitamin_d_ug,
    vitamin_c_mg,
    vitamin_b6_mg,
    vitamin_b12_ug,
    vitamin_e_mg,
    vitamin_a_ug,
    potassium_mg,
    phosphorus_mg,
    magnesium_mg,
    zinc_mg,
    cholesterol_mg,
    saturated_fat_g,
    monounsaturated_fat_g,
    polyunsaturated_fat_g,
  description, food_category_id, data_type, category_name, serving_gram_weight, serving_description,
  nutrient_density_score, protein_per_calorie, carb_to_fiber_ratio, fat_quality_ratio,
  -((CASE WHEN protein_g / macro_total > 0 THEN protein_g / macro_total * ln(protein_g / macro_total + 1e-6) ELSE 0.0 END)
    + (CASE WHEN fat_g / macro_total > 0 THEN fat_g / macro_total * ln(fat_g / macro_total + 1e-6) ELSE 0.0 END)
    + (CASE WHEN carbs_g / macro_total > 0 THEN carbs_g / macro_total * ln(carbs_g / macro_total + 1e-6) ELSE 0.0 END)) AS macro_balance_score,
  CAST(protein_g >= 20 AS INTEGER) AS is_high_protein,
  CAST(carbs_g <= 10 AS INTEGER) AS is_low_carb,
  CAST(fat_g <= 3 AS INTEGER) AS is_low_fat,
  CAST(energy_kcal <= 100 AS INTEGER) AS is_low_calorie,
  CAST(fiber_g >= 5 AS INTEGER) AS is_high_fiber,
  CAST(sodium_mg <= 140 AS INTEGER) AS is_low_sodium
FROM scored
