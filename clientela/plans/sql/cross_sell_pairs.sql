, held AS (
  SELECT fecha_corte, id_cliente, list_filter([
    CASE WHEN ind_cuentaexpansion = 1 THEN 'ind_cuentaexpansion' END,
    CASE WHEN ind_cuentaexpansionnegocios = 1 THEN 'ind_cuentaexpansionnegocios' END,
    CASE WHEN ind_cuentaexpansionpremium = 1 THEN 'ind_cuentaexpansionpremium' END,
    CASE WHEN ind_cuentaexperiencia = 1 THEN 'ind_cuentaexperiencia' END,
    CASE WHEN ind_cuentaprimera = 1 THEN 'ind_cuentaprimera' END,
    CASE WHEN ind_cuentaproyeccion = 1 THEN 'ind_cuentaproyeccion' END,
    CASE WHEN ind_cvautonomos = 1 THEN 'ind_cvautonomos' END,
    CASE WHEN ind_cvdirect = 1 THEN 'ind_cvdirect' END,
    CASE WHEN ind_cvhabit = 1 THEN 'ind_cvhabit' END,
    CASE WHEN ind_cvjove = 1 THEN 'ind_cvjove' END,
    CASE WHEN ind_cvjunior = 1 THEN 'ind_cvjunior' END,
    CASE WHEN ind_cvmas = 1 THEN 'ind_cvmas' END,
    CASE WHEN ind_cvprestige = 1 THEN 'ind_cvprestige' END,
    CASE WHEN ind_cvsenior = 1 THEN 'ind_cvsenior' END,
    CASE WHEN ind_estalinv = 1 THEN 'ind_estalinv' END,
    CASE WHEN ind_estalvi = 1 THEN 'ind_estalvi' END,
    CASE WHEN ind_fi = 1 THEN 'ind_fi' END,
    CASE WHEN ind_fialtent = 1 THEN 'ind_fialtent' END,
    CASE WHEN ind_pp = 1 THEN 'ind_pp' END,
    CASE WHEN ind_ppassoci = 1 THEN 'ind_ppassoci' END,
    CASE WHEN ind_ppemp = 1 THEN 'ind_ppemp' END,
    CASE WHEN ind_pprest = 1 THEN 'ind_pprest' END,
    CASE WHEN ind_diposit = 1 THEN 'ind_diposit' END,
    CASE WHEN ind_bonsestruc = 1 THEN 'ind_bonsestruc' END,
    CASE WHEN ind_cialp = 1 THEN 'ind_cialp' END,
    CASE WHEN ind_gransel = 1 THEN 'ind_gransel' END,
    CASE WHEN ind_rentvitindiv = 1 THEN 'ind_rentvitindiv' END,
    CASE WHEN ind_renttempind = 1 THEN 'ind_renttempind' END,
    CASE WHEN ind_renttempcol = 1 THEN 'ind_renttempcol' END,
    CASE WHEN ind_vrdafix = 1 THEN 'ind_vrdafix' END,
    CASE WHEN ind_rfixaval = 1 THEN 'ind_rfixaval' END,
    CASE WHEN ind_asvidaestgarcol = 1 THEN 'ind_asvidaestgarcol' END,
    CASE WHEN ind_asvidaestulinkc = 1 THEN 'ind_asvidaestulinkc' END,
    CASE WHEN ind_restorvrf = 1 THEN 'ind_restorvrf' END,
    CASE WHEN ind_credf = 1 THEN 'ind_credf' END,
    CASE WHEN ind_credv = 1 THEN 'ind_credv' END,
    CASE WHEN ind_hipfix = 1 THEN 'ind_hipfix' END,
    CASE WHEN ind_hipmixt = 1 THEN 'ind_hipmixt' END,
    CASE WHEN ind_hipoteca = 1 THEN 'ind_hipoteca' END,
    CASE WHEN ind_hipvar = 1 THEN 'ind_hipvar' END], lambda x: x IS NOT NULL) AS productos FROM enriched
), cut_sizes AS (SELECT fecha_corte, count(*) AS n_total FROM enriched GROUP BY 1),
singles AS (SELECT fecha_corte, p, count(*) AS n FROM (SELECT fecha_corte, unnest(productos) AS p FROM held) GROUP BY 1, 2),
pairs AS (
  SELECT fecha_corte, a, b, count(*) AS ambos FROM (
    SELECT fecha_corte, a.p AS a, b.p AS b FROM
      (SELECT fecha_corte, id_cliente, unnest(productos) AS p FROM held) a
      JOIN (SELECT fecha_corte, id_cliente, unnest(productos) AS p FROM held) b USING (fecha_corte, id_cliente)
    WHERE list_position(['ind_cuentaexpansion', 'ind_cuentaexpansionnegocios', 'ind_cuentaexpansionpremium', 'ind_cuentaexperiencia', 'ind_cuentaprimera', 'ind_cuentaproyeccion', 'ind_cvautonomos', 'ind_cvdirect', 'ind_cvhabit', 'ind_cvjove', 'ind_cvjunior', 'ind_cvmas', 'ind_cvprestige', 'ind_cvsenior', 'ind_estalinv', 'ind_estalvi', 'ind_fi', 'ind_fialtent', 'ind_pp', 'ind_ppassoci', 'ind_ppemp', 'ind_pprest', 'ind_diposit', 'ind_bonsestruc', 'ind_cialp', 'ind_gransel', 'ind_rentvitindiv', 'ind_renttempind', 'ind_renttempcol', 'ind_vrdafix', 'ind_rfixaval', 'ind_asvidaestgarcol', 'ind_asvidaestulinkc', 'ind_restorvrf', 'ind_credf', 'ind_credv', 'ind_hipfix', 'ind_hipmixt', 'ind_hipoteca', 'ind_hipvar'], a.p) < list_position(['ind_cuentaexpansion', 'ind_cuentaexpansionnegocios', 'ind_cuentaexpansionpremium', 'ind_cuentaexperiencia', 'ind_cuentaprimera', 'ind_cuentaproyeccion', 'ind_cvautonomos', 'ind_cvdirect', 'ind_cvhabit', 'ind_cvjove', 'ind_cvjunior', 'ind_cvmas', 'ind_cvprestige', 'ind_cvsenior', 'ind_estalinv', 'ind_estalvi', 'ind_fi', 'ind_fialtent', 'ind_pp', 'ind_ppassoci', 'ind_ppemp', 'ind_pprest', 'ind_diposit', 'ind_bonsestruc', 'ind_cialp', 'ind_gransel', 'ind_rentvitindiv', 'ind_renttempind', 'ind_renttempcol', 'ind_vrdafix', 'ind_rfixaval', 'ind_asvidaestgarcol', 'ind_asvidaestulinkc', 'ind_restorvrf', 'ind_credf', 'ind_credv', 'ind_hipfix', 'ind_hipmixt', 'ind_hipoteca', 'ind_hipvar'], b.p))
  GROUP BY 1, 2, 3
)
SELECT p.fecha_corte, p.a AS producto_a, p.b AS producto_b, p.ambos, sa.n AS na, sb.n AS nb,
  p.ambos / s.n_total AS soporte, p.ambos / sa.n AS confianza_a_b, p.ambos / sb.n AS confianza_b_a,
  p.ambos * s.n_total / (sa.n * sb.n) AS lift
FROM pairs p JOIN cut_sizes s USING (fecha_corte)
JOIN singles sa ON sa.fecha_corte = p.fecha_corte AND sa.p = p.a
JOIN singles sb ON sb.fecha_corte = p.fecha_corte AND sb.p = p.b
