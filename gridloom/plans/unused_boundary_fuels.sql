-- Boundary fuels that neither the base nor the generated chains create.
SELECT DISTINCT kind, fuel FROM spec_flows f
WHERE NOT EXISTS (SELECT 1 FROM base_members b WHERE b.set_name = 'FUEL' AND regexp_replace(b.value, '^\s+|\s+$', '', 'g') = f.fuel)
  AND NOT EXISTS (SELECT 1 FROM spec_end_uses u WHERE u.fuel <> 'ELC' AND u.fuel = f.fuel)
  AND NOT EXISTS (SELECT 1 FROM spec_plants p WHERE (p.type IS NULL OR p.type <> 'RNW') AND substr(p.plant, 4, 3) = f.fuel)
