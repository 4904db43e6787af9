, described_long AS (
  SELECT fecha_corte, v.orden, v.columna, v.valor FROM consolidated,
  LATERAL (VALUES
    (1, 'id_cliente', CAST(id_cliente AS DOUBLE)),
    (2, 'oficina', CAST(oficina AS DOUBLE)),
    (3, 'antig', CAST(antig AS DOUBLE)),
    (4, 'edad', CAST(edad AS DOUBLE)),
    (5, 'totalpasta', CAST(totalpasta AS DOUBLE)),
    (6, 'renta_final', CAST(renta_final AS DOUBLE)),
    (7, 'nivren', CAST(nivren AS DOUBLE)),
    (8, 'fase', CAST(fase AS DOUBLE)),
    (9, 'margecomercialut', CAST(margecomercialut AS DOUBLE)),
    (10, 'credit', CAST(credit AS DOUBLE)),
    (11, 'revolving', CAST(revolving AS DOUBLE)),
    (12, 'tothipo', CAST(tothipo AS DOUBLE)),
    (13, 'nominaimp', CAST(nominaimp AS DOUBLE)),
    (14, 'rdom', CAST(rdom AS DOUBLE)),
    (15, 'tpv', CAST(tpv AS DOUBLE)),
    (16, 'impoped', CAST(impoped AS DOUBLE)),
    (17, 'sio_vinculacion', CAST(sio_vinculacion AS DOUBLE)),
    (18, 'sio_desvinculacion', CAST(sio_desvinculacion AS DOUBLE)),
    (19, 'sio_ahorro', CAST(sio_ahorro AS DOUBLE)),
    (20, 'sio_aldia', CAST(sio_aldia AS DOUBLE)),
    (21, 'sio_captacion', CAST(sio_captacion AS DOUBLE)),
    (22, 'sio_financiacion', CAST(sio_financiacion AS DOUBLE)),
    (23, 'sio_mediospago', CAST(sio_mediospago AS DOUBLE)),
    (24, 'sio_transaccionalidad', CAST(sio_transaccionalidad AS DOUBLE)),
    (25, 'sio_proteccion', CAST(sio_proteccion AS DOUBLE)),
    (26, 'sio_noaccionable', CAST(sio_noaccionable AS DOUBLE)),
    (27, 'sio_accionabilidad', CAST(sio_accionabilidad AS DOUBLE)),
    (28, 'jubilados', CAST(jubilados AS DOUBLE)),
    (29, 'entre18_45', CAST(entre18_45 AS DOUBLE)),
    (30, 'entre46_65', CAST(entre46_65 AS DOUBLE)),
    (31, 'tipofamilia', CAST(tipofamilia AS DOUBLE)),
    (32, 'menores18', CAST(menores18 AS DOUBLE)),
    (33, 'miembrosfamilia', CAST(miembrosfamilia AS DOUBLE)),
    (34, 'ind_cuentaexpansion', CAST(ind_cuentaexpansion AS DOUBLE)),
    (35, 'ind_cuentaexpansionnegocios', CAST(ind_cuentaexpansionnegocios AS DOUBLE)),
    (36, 'ind_cuentaexpansionpremium', CAST(ind_cuentaexpansionpremium AS DOUBLE)),
    (37, 'ind_cuentaexperiencia', CAST(ind_cuentaexperiencia AS DOUBLE)),
    (38, 'ind_cuentaprimera', CAST(ind_cuentaprimera AS DOUBLE)),
    (39, 'ind_cuentaproyeccion', CAST(ind_cuentaproyeccion AS DOUBLE)),
    (40, 'ind_cvautonomos', CAST(ind_cvautonomos AS DOUBLE)),
    (41, 'ind_cvdirect', CAST(ind_cvdirect AS DOUBLE)),
    (42, 'ind_cvhabit', CAST(ind_cvhabit AS DOUBLE)),
    (43, 'ind_cvjove', CAST(ind_cvjove AS DOUBLE)),
    (44, 'ind_cvjunior', CAST(ind_cvjunior AS DOUBLE)),
    (45, 'ind_cvmas', CAST(ind_cvmas AS DOUBLE)),
    (46, 'ind_cvprestige', CAST(ind_cvprestige AS DOUBLE)),
    (47, 'ind_cvsenior', CAST(ind_cvsenior AS DOUBLE)),
    (48, 'ind_estalinv', CAST(ind_estalinv AS DOUBLE)),
    (49, 'ind_estalvi', CAST(ind_estalvi AS DOUBLE)),
    (50, 'ind_fi', CAST(ind_fi AS DOUBLE)),
    (51, 'ind_fialtent', CAST(ind_fialtent AS DOUBLE)),
    (52, 'ind_pp', CAST(ind_pp AS DOUBLE)),
    (53, 'ind_ppassoci', CAST(ind_ppassoci AS DOUBLE)),
    (54, 'ind_ppemp', CAST(ind_ppemp AS DOUBLE)),
    (55, 'ind_pprest', CAST(ind_pprest AS DOUBLE)),
    (56, 'ind_diposit', CAST(ind_diposit AS DOUBLE)),
    (57, 'ind_bonsestruc', CAST(ind_bonsestruc AS DOUBLE)),
    (58, 'ind_cialp', CAST(ind_cialp AS DOUBLE)),
    (59, 'ind_gransel', CAST(ind_gransel AS DOUBLE)),
    (60, 'ind_rentvitindiv', CAST(ind_rentvitindiv AS DOUBLE)),
    (61, 'ind_renttempind', CAST(ind_renttempind AS DOUBLE)),
    (62, 'ind_renttempcol', CAST(ind_renttempcol AS DOUBLE)),
    (63, 'ind_vrdafix', CAST(ind_vrdafix AS DOUBLE)),
    (64, 'ind_rfixaval', CAST(ind_rfixaval AS DOUBLE)),
    (65, 'ind_asvidaestgarcol', CAST(ind_asvidaestgarcol AS DOUBLE)),
    (66, 'ind_asvidaestulinkc', CAST(ind_asvidaestulinkc AS DOUBLE)),
    (67, 'ind_restorvrf', CAST(ind_restorvrf AS DOUBLE)),
    (68, 'ind_credf', CAST(ind_credf AS DOUBLE)),
    (69, 'ind_credv', CAST(ind_credv AS DOUBLE)),
    (70, 'ind_hipfix', CAST(ind_hipfix AS DOUBLE)),
    (71, 'ind_hipmixt', CAST(ind_hipmixt AS DOUBLE)),
    (72, 'ind_hipoteca', CAST(ind_hipoteca AS DOUBLE)),
    (73, 'ind_hipvar', CAST(ind_hipvar AS DOUBLE))) AS v(orden, columna, valor)
)
SELECT fecha_corte, columna, CAST(orden AS INTEGER) AS orden, count(valor) AS n, avg(valor) AS media,
  CASE WHEN count(valor) >= 2 THEN stddev_samp(valor) END AS desviacion, min(valor) AS minimo,
  quantile_cont(valor, 0.25) AS p25, quantile_cont(valor, 0.5) AS p50, quantile_cont(valor, 0.75) AS p75, max(valor) AS maximo
FROM described_long GROUP BY fecha_corte, columna, orden
